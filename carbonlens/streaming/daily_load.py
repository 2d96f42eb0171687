"""Daily CSV files of the delta feed, added to the stored emission fact as they arrive.

The fact begins as the initial load and only grows: a key that it holds never
changes, so repeats, replays and later revisions add nothing. Target, load log and
the stream's progress outlive a session; the next one goes on where the last ended.

The target is partitioned by year. A micro-batch reads the years that its new
lines name, not the whole target. Each file gets one line in the log. A retried
micro-batch finds its keys and files already there and adds neither again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carbonlens.operators.rows import keep_least
from carbonlens.plans.feed import valid_lines, with_reasons
from carbonlens.plans.warehouse import attach_id
from carbonlens.sources import schemas
from carbonlens.sources.store import CSV_READ_OPTIONS, TableStore

KEY = ["idCountry", "year", "idSource"]
#: What a load needs of a line; other columns of the files are not parsed.
LINE = ["record_id", "file_name", "loaded_at", "country", "year", "source", "co2emissions"]
TARGET = "idCountry int, year int, idSource int, co2emissions double, file_name string"
LOG = "file_name string, rows_read long, rows_valid long, rows_inserted long"
#: The feed writes times to the microsecond, which decides between lines of one file.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class DailyFactLoad:
    """The stored emission fact, its load log and the dimensions that give new lines their ids."""

    def __init__(self, store: TableStore, country_codes: DataFrame, aliases: DataFrame, countries: DataFrame, sources: DataFrame,
                 target: str = "daily_fact_emission", log: str = "daily_fact_log"):
        """``store`` names the history that the loads extend; later sessions open it by the same name."""
        self.store, self.target_name, self.log_name = store, target, log
        self.country_codes, self.aliases, self.countries, self.sources = country_codes, aliases, countries, sources

    def target(self) -> DataFrame:
        return self.store.read(self.target_name, TARGET).select("idCountry", "year", "idSource", "co2emissions", "file_name")

    def log(self) -> DataFrame:
        return self.store.read(self.log_name, LOG)

    def start(self, fact_emission: DataFrame) -> None:
        """Store the initial load, unless the history has one already."""
        if self.target().isEmpty():
            self._extend(fact_emission.withColumn("file_name", F.lit(None).cast("string")))

    def _extend(self, rows: DataFrame) -> None:
        """Append ``rows`` to the target, each year's from few tasks, so that later loads have few files to open."""
        self.store.append(rows.hint("rebalance", "year"), self.target_name, partition_by=["year"])

    def add(self, lines: DataFrame) -> None:
        """Add the keys that ``lines`` bring first, and one line per new file to the log.

        Of several lines for a new key, the one of the least file, load time and line id counts.
        """
        lines = lines.persist()
        try:
            valid = valid_lines(lines, self.country_codes, self.aliases)
            rows = attach_id(valid, "country", self.countries, "country", "idCountry")
            rows = attach_id(rows, "source", self.sources, "source", "idSource", broadcast=True)
            first = keep_least(rows.select(*KEY, F.coalesce("co2emissions", F.lit(0.0)).alias("co2emissions"), "file_name", "loaded_at", "record_id"),
                               KEY, ["file_name", "loaded_at", "record_id"])
            years = [r["year"] for r in lines.select("year").where("year IS NOT NULL").distinct().collect()]
            held = self.target().where(F.col("year").isin(years))
            self._extend(first.join(held, KEY, "left_anti").select(*KEY, "co2emissions", "file_name"))

            checked = with_reasons(lines, self.country_codes, self.aliases)
            counts = checked.groupBy("file_name").agg(F.count("*").alias("rows_read"), F.expr("count_if(__valid AND file_name IS NOT NULL) AS rows_valid"))
            inserted = self.target().where(F.col("year").isin(years)).groupBy("file_name").agg(F.count("*").alias("rows_inserted"))
            entries = counts.join(self.log(), "file_name", "left_anti").join(inserted, "file_name", "left").na.fill(0, ["rows_inserted"])
            self.store.append(entries.select("file_name", "rows_read", "rows_valid", "rows_inserted").coalesce(1), self.log_name)
        finally:
            lines.unpersist()

    def run(self, feed_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
        """Load every CSV file that ``feed_dir`` has and ``checkpoint`` does not know yet; return the target.

        With ``files_per_batch``, files load in the order in which they arrived.
        """
        reader = self.store.spark.readStream.schema(schemas.ENERGY_DELTAS).options(**CSV_READ_OPTIONS, timestampFormat=TIMESTAMPS, recursiveFileLookup="true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        query = (reader.csv(feed_dir).select(*LINE).writeStream.foreachBatch(lambda batch, _: self.add(batch))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return self.target()
