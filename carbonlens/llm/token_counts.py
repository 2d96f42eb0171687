"""Token counts kept in a cache that is keyed by content and tokenizer."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from carbonlens.llm.shared import stored
from carbonlens.llm.tokens import PieceEncoder

CACHE_COLUMNS = "content binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """All counts stored so far; a folder that does not exist yet is an empty cache."""
    try:
        return spark.read.schema(CACHE_COLUMNS).parquet(f"{cache}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_COLUMNS)


def _counted(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path, keeps_space=True)
        for batch in batches:
            counts = []
            for start in range(0, batch.num_rows, 256):
                counts += [len(ids) // 4 for ids in encoder.encode(batch.column("text").slice(start, 256).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])
    return count


def count_tokens(documents: DataFrame, tokenizer: str, cache: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file; its digest names
    the version. ``cache`` is a shared folder of stored counts. Contents with a
    stored count are not encoded; the others are encoded once each, however
    many rows hold them, and added to the cache in a folder of their own.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8) and
    ``n_tokens``. A null text counts as empty: 0 and 0. Repeated rows and null
    ids are rows like any other; other columns are ignored.
    """
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    rows = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "contents")

    known = read_cache(documents.sparkSession, cache).where(F.col("tokenizer") == version)
    missing = texts.select("content", "text").join(known, "content", "left_anti").dropDuplicates(["content"])
    new = missing.select("content", "text").mapInArrow(_counted(tokenizer), "content binary, n_tokens long")
    new.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.parquet(f"{cache}/batch-{uuid.uuid4().hex}")

    counts = (read_cache(documents.sparkSession, cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(counts, "content").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
