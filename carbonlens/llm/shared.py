"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carbonlens.session import checkpoint_root

#: A word: a run without space, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Each call writes a folder of its own; the folders are scratch data, which
    may be emptied once the job's result has been saved. ``options`` go to the
    Parquet writer.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: Column, folds: int) -> Column:
    """A row's fold: crc32 of its id as text, modulo ``folds`` (null ids: fold 0)."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))


def sampled_per_class(rows: DataFrame, label: str, id_column: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, the same ones in every run.

    Labels are counted first; then each row stays if the hash of its id falls
    below its label's share. Nothing is sorted, so a label that holds most of
    the rows costs no more than the others.
    """
    hashed = (F.xxhash64(F.col(id_column).cast("string"), F.lit(17)) % 1_000_000 + 1_000_000) % 1_000_000
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = counts.select(label, (F.lit(1_000_000.0) * per_class / F.col("count")).alias("_share"))
    return rows.join(F.broadcast(share), label).where(hashed < F.col("_share")).drop("_share")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a stream sorted by ``keys`` into tables of whole groups.

    Each table holds one or more complete groups; a group that continues in
    the next batch is kept back until its last row has come.
    """
    import pyarrow.compute as pc

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        same = None
        for k, value in zip(keys, last):
            equal = pc.equal(batch.column(k), value)
            same = equal if same is None else pc.and_(same, equal)
        start = pc.index(same, True).as_py()
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        elif held and all(held[-1].column(k)[-1] == v for k, v in zip(keys, last)):
            held.append(batch)
        else:
            if held:
                yield pa.Table.from_batches(held)
            held = [batch]
    if held:
        yield pa.Table.from_batches(held)
