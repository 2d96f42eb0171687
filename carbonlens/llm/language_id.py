"""Language identification by a small convolutional network over bytes.

Each byte has a learned embedding. Filters of several widths slide over a
window of bytes, the strongest response of each filter is kept, and a softmax
layer turns these maxima into languages. A text is cut into windows of fixed
length that cover it whole; their mean probabilities decide.

A network can also learn to reject: it then sees made-up texts beside the real
ones, in letters that form no language or in words of invented ones, and has
one more output for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carbonlens.llm.shared import sampled_per_class

#: Labelled texts of each language that reach the driver, at most about, and training windows of each text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 400, 4
WINDOW, EMBEDDING, WIDTHS, FILTERS = 256, 6, (2, 3, 4), 12
EPOCHS, BATCH, RATE = 12, 64, 0.01
UNKNOWN = "und"
#: First letter and number of letters of the alphabets of made-up texts; Latin comes more often, as most look-alikes share it.
ALPHABETS = [(0x61, 26), (0x61, 26), (0x61, 26), (0xDF, 33), (0x3B1, 25), (0x430, 32), (0x5D0, 27), (0x620, 43), (0x905, 53), (0xE01, 46),
             (0x3041, 86), (0x4E00, 5000), (0xAC00, 5000)]
#: Bytes from which on a text tells a language from noise; one in so many labelled texts sets the floor; the share of them that may lie below it.
TELLING, HELD_OUT, BELOW_FLOOR = 40, 5, 0.005


def windows(text: bytes) -> np.ndarray:
    """The text in rows of ``WINDOW`` bytes; the last row is filled with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Embedding, filters of several widths, max pooling, softmax.

    With ``rejects`` the last output stands for no known language. A text is
    rejected if the chances of all languages together are below ``floor``.
    """

    def __init__(self, languages: list[str], seed: int = 5, rejects: bool = False):
        random, outputs = np.random.default_rng(seed), len(languages) + rejects
        self.languages, self.floor = languages, 0.0
        self.weights = {"embedding": random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                        "out": np.zeros((FILTERS * len(WIDTHS), outputs), np.float32),
                        "out_bias": np.zeros(outputs, np.float32)}
        for width in WIDTHS:
            scale = (2 / (width * EMBEDDING)) ** 0.5
            self.weights[f"filter{width}"] = random.normal(0, scale, (width, EMBEDDING, FILTERS)).astype(np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Strongest response of each filter in each window, and where it was found.

        A filter's answer to a byte depends on the byte and its place in the
        filter only, so each place has a table of 256 answers to look up.
        """
        maxima, places = [], {}
        for width in WIDTHS:
            tables = self.weights["embedding"] @ self.weights[f"filter{width}"]
            length = WINDOW - width + 1
            response = tables[0].take(rows[:, :length], axis=0)
            for place in range(1, width):
                response += tables[place].take(rows[:, place:place + length], axis=0)
            places[width] = response.argmax(axis=1)
            maxima.append(np.take_along_axis(response, places[width][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(maxima, axis=1), 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window."""
        found = []
        for start in range(0, len(rows), 128):
            hidden = np.concatenate([self._maxima(rows[start:start + 128], width) for width in WIDTHS], axis=1)
            found.append(softmax(np.maximum(hidden, 0) @ self.weights["out"] + self.weights["out_bias"]))
        return np.concatenate(found)

    def answer(self, rows: np.ndarray) -> tuple[str, float]:
        """Language of a text and its chance, from the probabilities of the text's windows."""
        chances = rows.mean(axis=0)[:len(self.languages)]
        if chances.sum() < self.floor:
            return UNKNOWN, 0.0
        return self.languages[int(chances.argmax())], float(min(chances.max(), 1.0))

    def _maxima(self, rows: np.ndarray, width: int) -> np.ndarray:
        tables = self.weights["embedding"] @ self.weights[f"filter{width}"]
        length = WINDOW - width + 1
        response = tables[0].take(rows[:, :length], axis=0)
        for place in range(1, width):
            response += tables[place].take(rows[:, place:place + length], axis=0)
        return response.max(axis=1)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of a batch."""
        hidden, places = self.pooled(rows)
        error = softmax(hidden @ self.weights["out"] + self.weights["out_bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        for i, width in enumerate(WIDTHS):
            part, filters = back[:, i * FILTERS:(i + 1) * FILTERS], self.weights[f"filter{width}"]
            change = np.zeros_like(filters)
            for place in range(width):
                seen = np.take_along_axis(rows, places[width] + place, axis=1)
                change[place] = np.einsum("bfe,bf->ef", self.weights["embedding"][seen], part)
                np.add.at(found["embedding"], seen, part[:, :, None] * filters[place].T[None])
            found[f"filter{width}"] = change
        return found

    def fit(self, rows: np.ndarray, labels: np.ndarray, seed: int = 6) -> None:
        """Adam over shuffled batches."""
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for start in range(0, len(rows), BATCH):
                chosen, step = order[start:start + BATCH], step + 1
                for name, gradient in self.gradients(rows[chosen], labels[chosen]).items():
                    mean[name] += 0.1 * (gradient - mean[name])
                    square[name] += 0.001 * (gradient**2 - square[name])
                    self.weights[name] -= (RATE * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def made_up(text: str, random: np.random.Generator) -> str:
    """``text`` in no known language: its letters exchanged one for one, each drawn anew, or all characters shuffled."""
    first, count = ALPHABETS[random.integers(len(ALPHABETS))]
    kind = random.integers(3)
    if kind == 0:
        letters = sorted({c for c in text.lower() if c.isalpha()})
        other = dict(zip(letters, map(chr, first + random.integers(0, count, len(letters)))))
        return "".join(other[c] if c in other else other[c.lower()].upper() if c.lower() in other else c for c in text)
    if kind == 1:
        return "".join(chr(new) if c.isalpha() else c for c, new in zip(text, first + random.integers(0, count, len(text))))
    return "".join(random.permutation(list(text)))


def fit_network(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                rejects: bool = False) -> ByteNetwork:
    """Train on a bounded sample of the documents with a language.

    Each sampled text gives a few windows from all over it. Without any
    labelled text the network knows no language and answers ``und``.

    With ``rejects`` the network also answers ``und`` for letter noise and for
    languages that no document is labelled with. Labelled texts held out of the
    training set the floor for that, so that nearly all of them stay above it.
    Texts of a few letters are hardly ever rejected.
    """
    labelled = documents.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    sample = sampled_per_class(labelled.select(id_column, text_column, language_column), language_column, id_column, TEXTS_PER_LANGUAGE)
    text = F.encode(text_column, "UTF-8")
    spread = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda i: F.substring(
        text, (F.greatest(F.length(text) - WINDOW, F.lit(0)) * i / (WINDOWS_PER_TEXT - 1)).cast("int") + 1, F.lit(WINDOW)))
    texts = sorted((row["language"], [bytes(window) for window in row["windows"]]) for row in
                   sample.select(F.col(language_column).alias("language"), F.array_distinct(spread).alias("windows")).collect())
    languages, held_out = sorted({language for language, _ in texts}), []
    if rejects:
        # Counted within each language, so that one with few texts is learned from all of them.
        of_language = [[cut for name, cut in texts if name == language] for language in languages]
        held_out = [cut for cuts in of_language for cut in cuts[HELD_OUT - 1::HELD_OUT]]
        texts = [(name, cut) for name, cuts in zip(languages, of_language) for i, cut in enumerate(cuts, 1) if i % HELD_OUT]
    examples = sorted((language, window) for language, cut in texts for window in cut)
    labels = [languages.index(language) for language, _ in examples]
    rows = [windows(window)[0] for _, window in examples]
    if rejects:
        random = np.random.default_rng(7)
        others = [made_up(window.decode("utf-8", "ignore"), random) for _, window in examples[::2] if len(window) >= TELLING]
        rows += [windows(text.encode("utf-8"))[0] for text in others]
        labels += [len(languages)] * len(others)
    network = ByteNetwork(languages, rejects=rejects)
    if rows:
        network.fit(np.stack(rows), np.array(labels))
    if held_out:
        known = [network.probabilities(np.stack([windows(window)[0] for window in cut]))[:, :-1].sum(axis=1).mean() for cut in held_out]
        network.floor = min(0.5, float(np.quantile(known, BELOW_FLOOR)))
    return network


def _identified(network: ByteNetwork):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [text if text and any(map(str.isalpha, text)) else None for text in part.column("text").to_pylist()]
                known = [i for i, text in enumerate(texts) if text is not None and network.languages]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    cut = [windows(texts[i].encode("utf-8", "replace")) for i in known]
                    found, first = network.probabilities(np.concatenate(cut)), 0
                    for i, rows in zip(known, cut):
                        names[i], scores[i] = network.answer(found[first:first + len(rows)])
                        first += len(rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "lang_score"])
    return identify


def identify_language(documents: DataFrame, network: ByteNetwork, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document, from its whole text.

    A text without any letter, a null one, and one that the network rejects is
    ``und`` with score 0.
    Repeated rows are judged alike; all other columns stay, but for earlier
    ones with the two new names, which are replaced. An empty table gives an
    empty result.
    """
    rows = documents.drop("lang_pred", "lang_score")
    if text_column != "text":
        raise ValueError("the text column must be called text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_identified(network), f"{kept}, lang_pred string, lang_score double")
