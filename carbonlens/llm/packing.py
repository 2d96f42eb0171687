"""Packing of token streams into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from carbonlens.llm.shared import stored
from carbonlens.llm.tokens import PieceEncoder

ROW_IDS = 65_536  # ids in one stored row; a longer document takes several rows


def _tokenized(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = PieceEncoder(path, keeps_space=False), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                some = batch.slice(first, 2048)
                rows = []
                for id_, ids in zip(some.column("id"), encoder.encode([t.as_py() or "" for t in some.column("text")])):
                    ids += end
                    for start in range(0, len(ids), 4 * ROW_IDS):
                        rows.append((id_.as_py(), part, position, start // 4, len(ids) // 4, ids[start:start + 4 * ROW_IDS]))
                        position += len(rows[-1][-1]) // 4
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column("id").type), *(pa.array(c, pa.int64()) for c in columns[1:5]), pa.array(columns[5], pa.binary())],
                    ["id", "part", "position", "start", "doc_tokens", "ids"])
    return tokenize


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = 4096,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Concatenate all documents' tokens and cut them into sequences of ``length``.

    ``tokenizer`` is the path of a tokenizer file that drops white space;
    ``end_id`` follows each document. One row per piece, a document's part in
    one sequence: the id, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every id is in exactly one
    piece, and only the last sequence is shorter than ``length``.

    The first pass encodes the texts and numbers the tokens of each partition
    from 0; the sums of the partitions before it then place each partition in
    the whole stream, and the second pass cuts at multiples of ``length``.

    A null or empty text is the end id alone. Repeated rows and null ids are
    packed like any other; other columns are ignored; an empty table gives no
    piece. A very long text is stored in several rows and may have two
    adjoining pieces in one sequence.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tokens = stored(documents.mapInArrow(
        _tokenized(tokenizer, end_id), f"id {documents.schema['id'].dataType.simpleString()}, part long, position long, start long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").withColumns({
        "at": F.col("before") + F.col("position"), "count": (F.length("ids") / 4).cast("long")})
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + count - 1) div {length}"))))
    window = F.col("sequence_id") * length
    pieces = cut.withColumns({"from": F.greatest(window - F.col("at"), F.lit(0)),
                              "to": F.least(window + length - F.col("at"), F.col("count"))})
    return pieces.select(
        F.col("id").alias(id_column), (F.col("start") + F.col("from")).alias("start"), (F.col("to") - F.col("from")).alias("length"),
        F.expr("substring(ids, cast(4 * from + 1 as int), cast(4 * (to - from) as int))").alias("ids"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("from") - window).alias("offset"))
