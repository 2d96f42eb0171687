"""Headed CSV files: typed reads, all-string reads and the options both share.

Doubled quotes inside quoted fields are the escape (RFC 4180); leading and
trailing spaces are kept; empty fields, quoted or not, read as null. ``NA``
and ``NaN`` stay text unless a column's type parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carbonlens.sources.store import CSV_READ_OPTIONS


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """A headed CSV file or folder with declared column types.

    Without ``schema`` the types are inferred (an extra pass over the data);
    with it, columns bind by position and values that do not parse become
    null.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", sep).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """A headed CSV with every column read as text, values untouched."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return read_csv(spark, path, schema, sep)
