"""Where jobs write their tables.

Every job run writes into fresh folders named by the run id, so a write never
overwrites or deletes earlier data. "Replacing" a table means pointing the
catalog table at the new folder, in one step while its columns stay the same.
Readers go through ``spark.table(name)`` and so always see the latest complete
version; a run that dies half way leaves the catalog pointing at the previous
version. Only a change of columns or format drops the old definition (never
its files) before the new one is made.

Append-only tables belong to a history. A store without one starts a history
of its own, so a replay begins with empty tables. Stores opened with the same
history, also in later sessions, extend the same tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carbonlens.session import run_id, store_root


# CSV as written and read back: headed, doubled-quote escaping, no trimming
# of leading or trailing spaces (Spark's writer trims by default), and an
# empty string kept apart from null.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
# Writing marks an empty string as a quoted empty field and null as an empty
# field, so other readers can keep them apart; Spark's CSV reader reads both
# as null, which is why tables that need the difference are kept as Parquet.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = dict(CSV_OPTIONS)


class TableStore:
    """Versioned Parquet/CSV tables under one root, registered in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = "carbonlens", history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.run = run_id()
        self.history = history or self.run
        self._versions: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @classmethod
    def for_session(cls, spark: SparkSession, database: str = "carbonlens", history: str | None = None) -> "TableStore":
        return cls(spark, store_root(spark), database, history)

    def path(self, name: str) -> str:
        """The folder of the append-only table ``name`` in this store's history."""
        return os.path.join(self.root, name, f"run={self.history}")

    def new_version_path(self, name: str) -> str:
        """A fresh folder for the next version of ``name`` written in this run."""
        self._versions[name] = self._versions.get(name, 0) + 1
        return os.path.join(self.root, name, f"run={self.run}-{self._versions[name]}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _register(self, name: str, path: str, fmt: str, df: DataFrame, options: dict) -> DataFrame:
        table = self.qualified(name)
        if self._is_current_form(table, fmt, df):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=path, source=fmt, schema=df.schema, **options)
        return self.spark.table(table)

    def _is_current_form(self, table: str, fmt: str, df: DataFrame) -> bool:
        """Whether ``table`` exists with the format and columns of ``df``."""
        if not self.spark.catalog.tableExists(table):
            return False
        provider = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()
        return (provider is not None and provider["data_type"].lower() == fmt
                and self.spark.table(table).schema.simpleString() == df.schema.simpleString())

    def replace_table(self, df: DataFrame, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
        """Write ``df`` as this run's version of ``name`` and make it current."""
        path = self.new_version_path(name)
        df.write.format(fmt).options(**options).save(path)
        return self._register(name, path, fmt, df, options)

    def write_version(self, df: DataFrame, name: str) -> tuple[str, DataFrame]:
        """Write a new version of ``name`` without making it current; its folder and what is in it."""
        path = self.new_version_path(name)
        df.write.parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def publish(self, name: str, path: str, df: DataFrame) -> DataFrame:
        """Make the version in ``path`` the current one."""
        return self._register(name, path, "parquet", df, {})

    def current(self, name: str) -> DataFrame:
        """The current version of ``name``, also after a later one replaces it."""
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").first()["data_type"]
        return self.spark.read.schema(self.spark.table(self.qualified(name)).schema).parquet(location)

    def write_parquet(self, df: DataFrame, name: str) -> DataFrame:
        """A Parquet folder that replaces the previous version of ``name``."""
        return self.replace_table(df, name, "parquet")

    def write_csv(self, df: DataFrame, name: str, single_file: bool = False) -> DataFrame:
        """A headed CSV folder; ``single_file`` only for bounded tables such as dimensions."""
        out = df.coalesce(1) if single_file else df
        return self.replace_table(out, name, "csv", **CSV_WRITE_OPTIONS)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Append to the append-only table ``name``."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, schema) -> DataFrame:
        """All rows appended to ``name`` in this store's history; empty before the first append."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
