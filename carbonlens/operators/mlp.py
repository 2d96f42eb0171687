"""A small fully connected network fitted with Adam on mean absolute error.

Used inside grouped-map tasks: Spark partitions the work by entity, and
each task fits the tiny network of one entity (a few dozen rows) with NumPy.
Parameters travel as one flat array per entity, layer by layer: the weight
matrix (inputs x outputs, row-major) and then the bias vector.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

ACTIVATIONS = {
    "tanh": (np.tanh, lambda a: 1.0 - a * a),
    "relu": (lambda z: np.maximum(z, 0.0), lambda a: (a > 0).astype(float)),
    "linear": (lambda z: z, lambda a: np.ones_like(a)),
}


def stable_seed(*parts: object) -> int:
    """A seed that depends only on the given values (not on the Python hash seed)."""
    return zlib.crc32("\x1f".join(str(p) for p in parts).encode("utf-8"))


def parameter_count(sizes: list[int]) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def unflatten(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    layers, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = flat[at:at + a * b].reshape(a, b)
        at += a * b
        layers.append((w, flat[at:at + b]))
        at += b
    return layers


def flatten(layers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in layers])


def init_layers(sizes: list[int], rng: np.random.Generator, bias_range: float = 0.0):
    """Glorot-uniform weights; biases uniform in +-bias_range (0 gives zeros)."""
    layers = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        w = rng.uniform(-limit, limit, size=(a, b))
        bias = rng.uniform(-bias_range, bias_range, size=b) if bias_range else np.zeros(b)
        layers.append((w, bias))
    return layers


def forward(layers, x: np.ndarray, hidden: str, output: str = "linear") -> list[np.ndarray]:
    """Activations of every layer, the input first."""
    acts = [x]
    for i, (w, b) in enumerate(layers):
        name = output if i == len(layers) - 1 else hidden
        acts.append(ACTIVATIONS[name][0](acts[-1] @ w + b))
    return acts


def predict(flat: np.ndarray, sizes: list[int], x: np.ndarray, hidden: str) -> np.ndarray:
    return forward(unflatten(np.asarray(flat, dtype=float), sizes), x, hidden)[-1]


@dataclass
class Fit:
    params: np.ndarray
    best_epoch: int
    loss: float


def fit_mae(x: np.ndarray, y: np.ndarray, sizes: list[int], hidden: str, rng: np.random.Generator,
            epochs: int = 100, learning_rate: float = 0.001, batch_size: int = 32, bias_range: float = 0.0,
            x_val: np.ndarray | None = None, y_val: np.ndarray | None = None,
            patience: int | None = None, min_delta: float = 0.0) -> Fit:
    """Fit with Adam on mean absolute error; keep the parameters of the best epoch.

    The best epoch is judged on the validation rows when given, else on the
    training loss. With ``patience`` training stops after that many epochs
    without an improvement larger than ``min_delta``.
    """
    layers = init_layers(sizes, rng, bias_range)
    flat = flatten(layers)
    m, v = np.zeros_like(flat), np.zeros_like(flat)
    beta1, beta2, eps, step = 0.9, 0.999, 1e-7, 0
    best = Fit(flat.copy(), 0, np.inf)
    since = 0
    n = len(x)
    for epoch in range(1, epochs + 1):
        order = rng.permutation(n)
        for start in range(0, n, batch_size):
            idx = order[start:start + batch_size]
            layers = unflatten(flat, sizes)
            acts = forward(layers, x[idx], hidden)
            delta = np.sign(acts[-1] - y[idx]) / delta_size(y[idx])
            grads = []
            for i in range(len(layers) - 1, -1, -1):
                w, _ = layers[i]
                name = "linear" if i == len(layers) - 1 else hidden
                delta = delta * ACTIVATIONS[name][1](acts[i + 1])
                grads.append((acts[i].T @ delta, delta.sum(axis=0)))
                delta = delta @ w.T
            g = flatten(grads[::-1])
            step += 1
            m = beta1 * m + (1 - beta1) * g
            v = beta2 * v + (1 - beta2) * g * g
            m_hat, v_hat = m / (1 - beta1 ** step), v / (1 - beta2 ** step)
            flat = flat - learning_rate * m_hat / (np.sqrt(v_hat) + eps)
        if x_val is not None and len(x_val):
            loss = float(np.mean(np.abs(predict(flat, sizes, x_val, hidden) - y_val)))
        else:
            loss = float(np.mean(np.abs(predict(flat, sizes, x, hidden) - y)))
        if loss < best.loss - min_delta:
            best, since = Fit(flat.copy(), epoch, loss), 0
        else:
            since += 1
            if patience is not None and since >= patience:
                break
    if best.best_epoch == 0:
        best = Fit(flat.copy(), epochs, best.loss)
    return best


def delta_size(y: np.ndarray) -> float:
    """Number of output values in a batch: the mean in the loss divides by it."""
    return float(y.size)
