"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text that resembles the good ones compresses better with the
good dictionary. The difference of the two compressed sizes, per byte of
text, is calibrated into a probability by logistic regression. The smaller
size per byte is its second input: text that repeats itself is short under
either dictionary, whatever words it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carbonlens.llm.shared import sampled_per_class

#: At most about so many labelled texts of each class reach the driver, and so many bytes of each text's middle.
TEXTS_PER_CLASS, BYTES_PER_TEXT = 1_500, 4_096
DICTIONARY_BYTES, BLOCK_BYTES = 65_536, 4_096
LEVEL = 6


class CompressionClassifier:
    """Two dictionaries and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, offset: float = 0.0):
        self.good, self.bad, self.weights = good, bad, np.array([0.0, 0.0, offset])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def measures(self, text: bytes) -> tuple[float, float, float]:
        """Per byte of the whole text: size under the bad dictionary less that under the good one, and the smaller size; then 1.

        The text is compressed in blocks, each on its own, so that the
        dictionaries and not the text's earlier parts explain it.
        """
        import zstandard

        if not hasattr(self, "compressors"):
            self.compressors = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
                d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), level=LEVEL) for d in (self.good, self.bad)]
        good = bad = 0
        for start in range(0, len(text), BLOCK_BYTES):
            block = text[start:start + BLOCK_BYTES]
            good += len(self.compressors[0].compress(block))
            bad += len(self.compressors[1].compress(block))
        return (bad - good) / max(len(text), 1), min(good, bad) / max(len(text), 1), 1.0

    def score(self, text: str | None) -> float:
        value = self.weights @ self.measures((text or "").encode("utf-8", "replace"))
        return float(1 / (1 + np.exp(-np.clip(value, -50, 50))))


def calibrated(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(rows @ found, -50, 50)))
        gradient = rows.T @ (weights * (labels - expected)) - 1e-3 * found
        curvature = (rows * (weights * expected * (1 - expected))[:, None]).T @ rows + 1e-3 * np.eye(len(found))
        step = np.linalg.solve(curvature, gradient)
        found += step
        if np.abs(step).max() < 1e-9:
            break
    return found


def fit_classifier(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> CompressionClassifier:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 (bad).

    Reads a bounded sample of each class: half of it fills the dictionaries,
    the other half calibrates the score, weighted so that it stands for the
    labelled classes' true sizes. Without labels of both classes every text
    scores the share of good labels, or 0.5.
    """
    labels = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_labelled"), F.col(label_column).alias("_label")).distinct()
    sizes = {row["_label"]: row["count"] for row in labels.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        prior = 0.5 if not sizes else float(1 in sizes)
        return CompressionClassifier(b"", b"", float(np.clip((prior - 0.5) * 100, -50, 50)))
    chosen = sampled_per_class(labels, "_label", "_labelled", TEXTS_PER_CLASS)
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    middle = F.substring(text, F.greatest((F.length(text) - BYTES_PER_TEXT) / 2, F.lit(0)).cast("int") + 1, F.lit(BYTES_PER_TEXT))
    rows = (documents.join(F.broadcast(chosen), F.col(id_column) == F.col("_labelled"))
            .select("_labelled", "_label", middle.alias("bytes")).collect())
    rows.sort(key=lambda row: (row["_labelled"], row["bytes"]))
    content = {label: [bytes(r["bytes"]) for r in rows if r["_label"] == label] for label in (0, 1)}
    share = {label: max(1, DICTIONARY_BYTES // max(1, len(texts[::2]))) for label, texts in content.items()}
    dictionaries = {label: b"\n".join(t[:max(256, share[label])] for t in texts[::2])[-DICTIONARY_BYTES:] for label, texts in content.items()}
    model = CompressionClassifier(dictionaries[1], dictionaries[0])
    held = [(model.measures(text), label, sizes[label] / max(1, len(texts[1::2])))
            for label, texts in content.items() for text in texts[1::2]]
    if held:
        values, marks, weights = map(np.array, zip(*held))
        model.weights = calibrated(values, marks, weights / weights.sum() * len(weights))
    return model


def _scored(model: CompressionClassifier):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores], ["id", "score"])
    return score


def score_quality(documents: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every document, from its whole text.

    Null and empty texts get the score of an offset without any measure. Repeated rows
    score alike, null ids stay, other columns are ignored and an empty table
    gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_scored(model), f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
