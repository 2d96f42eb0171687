"""Passages that earlier documents already hold, by relative Lempel-Ziv factors.

The reference of a document is the text of all documents with smaller ids. It is
indexed in blocks whose borders the text itself decides: each window of words is
keyed by the smallest hash of a short word run in it, and a block is a run of
windows with one key. Equal text therefore falls into equal blocks wherever it
stands, and a document is factored by looking its blocks up:

* a block whose whole digest an earlier document has is a factor, and all its
  windows are repeated; neighbouring factors join to long spans;
* at the borders of factors, blocks differ but may still share windows. Where a
  block's key also occurs in other blocks, its windows are looked up one by one.

Both lookups keep only the first document of each digest, so a passage that very
many documents share costs one row each and is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carbonlens.llm.minhash_dedup import mixed
from carbonlens.llm.shared import stored

KEY_WORDS = 10                      # words in the runs whose hashes key the windows
CHUNK = 1 << 16                     # rows of blocks or windows that a task returns at once
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


class WordHashes:
    """Hashes of any run of a text's words, from one pass over the words."""

    def __init__(self, words: list[bytes]):
        from xxhash import xxh3_64_intdigest

        powers = np.cumprod(np.full(len(words), FACTOR), dtype=np.uint64)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        self.inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(words), INVERSE), dtype=np.uint64)])

    def of_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def window_keys(hashes: WordHashes, count: int, window: int) -> np.ndarray:
    """For each window of a text of ``count`` words, the smallest hash of a run of KEY_WORDS words in it."""
    width = min(KEY_WORDS, window)
    starts = np.arange(count - width + 1)
    low, span, wanted = hashes.of_runs(starts, starts + width), 1, window - width + 1
    while span < wanted:
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def text_blocks(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, WordHashes | None]:
    """First windows, window counts, keys and digests of a text's blocks."""
    words = (text or "").encode("utf-8").split()
    if len(words) < window:
        none = np.empty(0, np.int64)
        return none, none, none, none, None
    hashes = WordHashes(words)
    keys = window_keys(hashes, len(words), window)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(keys)]])
    digests = hashes.of_runs(starts, ends + window - 1)
    return starts, ends - starts, keys[starts].view(np.int64), digests.view(np.int64), hashes


def _rows_of_texts(batch: pa.RecordBatch, found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """What was ``found`` in each text of ``batch``, as rows beside the text's id and content."""
    columns, rows = [], 0
    for text, arrays in enumerate(found):
        columns.append(arrays)
        rows += len(arrays[0])
        if rows > CHUNK or text == batch.num_rows - 1:
            texts = np.repeat(np.arange(text + 1 - len(columns), text + 1), [len(c[0]) for c in columns])
            picked = batch.select(["id", "content"]).take(pa.array(texts))
            yield pa.RecordBatch.from_arrays([*picked.columns, *[pa.array(np.concatenate(c)) for c in zip(*columns)]], ["id", "content", *names])
            columns, rows = [], 0


def _blocks(window: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (text_blocks(text.as_py(), window)[:4] for text in batch.column("text"))
            yield from _rows_of_texts(batch, found, ["start", "windows", "key", "digest"])
    return blocks


def _windows(window: int):
    """Keys and digests of the windows in each text's listed blocks."""
    def listed_windows(text: str, listed: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, counts, keys, _, hashes = text_blocks(text, window)
        chosen = np.isin(starts, listed)
        starts, counts, keys = starts[chosen], counts[chosen], keys[chosen]
        # Consecutive numbers from each block's start.
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return at, np.repeat(keys, counts), hashes.of_runs(at, at + window).view(np.int64)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (listed_windows(text.as_py(), starts.values.to_numpy()) for text, starts in zip(batch.column("text"), batch.column("starts")))
            yield from _rows_of_texts(batch, found, ["start", "key", "digest"])
    return windows


def _without(window: int):
    """Texts without the words of the windows that start in the given spans."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = (text.as_py() or "").encode("utf-8").split()
                counts.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        edges[span["start"]] += 1
                        edges[span["start"] + span["windows"] + window - 1] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["id", "n_words", "n_removed", "text"])
    return remove


def _earlier(first: str, own: Column) -> Column:
    """Whether the first document of a digest comes before one's own; a document without an id comes last."""
    return F.coalesce(F.col(first) < own, own.isNull() & F.col(first).isNotNull())


def without_repeats(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the passages that a document with a smaller id also holds.

    A passage is any ``window`` consecutive words (runs of characters other than
    ASCII white space). Each word goes that lies in such a passage; what counts is
    the input, not what is left of it. Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    Null and wordless texts have no words, and texts with fewer than ``window``
    words lose none. Rows with equal ids take nothing from each other. A null id
    counts as greater than any other. Other columns are ignored; an empty table
    gives an empty result.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("content"))
    kind = documents.schema["id"].dataType.simpleString()
    blocks = stored(documents.mapInArrow(_blocks(window), f"id {kind}, content long, start long, windows long, key long, digest long"), "text-blocks")

    # Only keys that several rows have can lead to a repeated window.
    firsts = blocks.groupBy("key", "digest").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    shared = firsts.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("times").alias("rows")).where("rows > 1")
    index = stored(firsts.join(shared.select("key", "kinds"), "key"), "block-index")
    looked_up = blocks.join(index, ["key", "digest"])
    factor = _earlier("first", F.col("id"))
    looked_up = stored(looked_up.select("id", "content", "start", "windows", factor.alias("factor"), (~factor & (F.col("kinds") > 1)).alias("border"))
                       .where("factor or border"), "factors")
    spans = looked_up.where("factor").select("id", "content", "start", "windows")

    same_row = lambda left, right: left["id"].eqNullSafe(right["id"]) & (left["content"] == right["content"])
    borders = looked_up.where("border").groupBy("id", "content").agg(F.collect_list("start").alias("starts"))
    inside = documents.join(borders, same_row(documents, borders)).select(documents["id"], documents["content"], "text", "starts")
    windows = stored(inside.mapInArrow(_windows(window), f"id {kind}, content long, start long, key long, digest long"), "border-windows")
    # The windows of factors were found in other documents; their first documents also stand in the border blocks.
    known = windows.groupBy("key", "digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = windows.join(known, ["key", "digest"]).where(_earlier("first", F.col("id"))).select("id", "content", "start", F.lit(1).cast("long").alias("windows"))

    by_row = spans.union(repeated).groupBy("id", "content").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    marked = documents.join(by_row, same_row(documents, by_row), "left").select(documents["id"], "text", "spans")
    return marked.mapInArrow(_without(window), f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)
