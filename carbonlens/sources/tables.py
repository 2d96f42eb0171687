"""Readers for the raw tables of a data folder.

A data folder holds one Parquet file (or folder) per raw table, named
``<table>.parquet``, or one CSV file (or folder) named ``<table>.csv``. Each
reader applies the declared schema, so only the declared columns are scanned.
Broken CSV records are left out; ``csv_intake.take_in`` keeps them for review.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carbonlens.sources import schemas
from carbonlens.sources.csv_intake import read_records


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table; with ``declared`` the declared schema is applied."""
    reader, schema = spark.read, schemas.RAW_SCHEMAS[name]
    if declared:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    records = read_records(spark, os.path.join(data_dir, f"{name}.csv"), schema)
    return records.where("reason IS NULL").select(*schema.fieldNames())


class RawTables:
    """The raw inputs of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def stored(self, name: str) -> DataFrame:
        """The table with every column as stored, for profiling."""
        return read_raw(self.spark, self.data_dir, name, declared=False)
