"""Structured Streaming ingestion of the delta feed.

The feed arrives as files in a folder. A streaming aggregation keeps, in the
state store, the best line seen so far for each (country, year, source) key:
the first arrival (least load time, then line id) or the newest revision
(change time, then load time, then line id). In update mode each micro-batch
emits every key that received a line, and ``foreachBatch`` appends the best
lines that the append-only target table does not hold yet.

* The current table is the best line per key over the target, so it does not
  depend on how files are grouped into micro-batches or in which order they
  are picked up.
* Progress and state live in the checkpoint folder: after a stop the query
  resumes from the last committed batch and nothing is lost or added twice.
* A micro-batch delivered twice (a retry after a failure) emits the same
  lines; an anti join against the target on (key, line id, load time)
  drops those already appended, so the retry adds nothing.

No watermark is set: the state is the current-state fact itself (one entry
per key), not a window that could be closed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonlens.operators.rows import keep_greatest, keep_least
from carbonlens.plans.feed import FACT, FIRST_ARRIVAL, KEY, NEWEST, valid_lines
from carbonlens.session import checkpoint_root, run_id
from carbonlens.sources import schemas

ORDERS = {"first": FIRST_ARRIVAL, "newest": NEWEST}
TARGET_COLUMNS = FACT + ["loaded_at", "file_name"]


_FIELDS = {f.name: f for f in schemas.ENERGY_DELTAS.fields}
TARGET_SCHEMA = StructType([_FIELDS[c] for c in TARGET_COLUMNS])


def _read_target(spark: SparkSession, path: str) -> DataFrame:
    """The append-only target; empty before the first append."""
    try:
        return spark.read.schema(TARGET_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TARGET_SCHEMA)


def current_table(spark: SparkSession, target_path: str, keep: str) -> DataFrame:
    """The current-state table: the best line per key over the append-only target."""
    target = _read_target(spark, target_path)
    pick = keep_least if keep == "first" else keep_greatest
    return pick(target, KEY, ORDERS[keep]).select(*FACT)


def best_lines(stream: DataFrame, country_codes: DataFrame, aliases: DataFrame, keep: str) -> DataFrame:
    """A streaming aggregation: the best valid line per key (kept in the state store)."""
    valid = valid_lines(stream.select(*schemas.ENERGY_DELTAS.fieldNames()), country_codes, aliases)
    order = ORDERS[keep]
    others = [c for c in TARGET_COLUMNS if c not in KEY and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = F.min(packed) if keep == "first" else F.max(packed)
    grouped = valid.groupBy(*KEY).agg(best.alias("__best"))
    return grouped.select(*KEY, *[F.col(f"__best.{c}").alias(c) for c in order + others])


def append_changed(batch: DataFrame, target_path: str) -> None:
    """Append a micro-batch's changed lines, skipping any already in the target."""
    spark = batch.sparkSession
    existing = _read_target(spark, target_path).select(*KEY, "record_id", "loaded_at")
    fresh = batch.select(*TARGET_COLUMNS).join(existing, KEY + ["record_id", "loaded_at"], "left_anti")
    fresh.write.mode("append").parquet(target_path)


def ingest_feed(spark: SparkSession, feed_dir: str, country_codes: DataFrame, aliases: DataFrame,
                target_path: str, checkpoint_path: str, keep: str = "first",
                max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Stream every feed file now in ``feed_dir`` into the target; return the current table.

    ``keep`` is ``"first"`` (the first arrival of each key wins; later
    revisions add nothing) or ``"newest"`` (the newest revision wins; late
    lines never replace newer ones). The query runs with an available-now
    trigger, so it processes what is there in as many micro-batches as
    ``max_files_per_trigger`` asks for, commits, and stops; running it again
    with the same checkpoint picks up only new files. ``state_partitions``
    sets the number of state-store partitions for a new checkpoint (the
    session's shuffle partitions otherwise); a restarted query keeps the
    number its checkpoint recorded.
    """
    reader = spark.readStream.schema(schemas.ENERGY_DELTAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(feed_dir)
    changed = best_lines(stream, country_codes, aliases, keep)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_changed(batch, target_path)

    writer = (changed.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path).trigger(availableNow=True))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        # The query copies the session's settings when it starts.
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return current_table(spark, target_path, keep)


def stream_locations(spark: SparkSession, store_root: str, name: str) -> tuple[str, str]:
    """A fresh target folder under the store root and a checkpoint folder for one stream."""
    tag = run_id()
    return (os.path.join(store_root, name, f"run={tag}"),
            os.path.join(checkpoint_root(spark), "streams", name, f"run={tag}"))
