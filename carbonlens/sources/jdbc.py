"""Relational database tables through Spark's JDBC source.

The database is the user's (``url`` and ``properties`` name it and its
driver); nothing here starts one. Reads are partitioned on a numeric key so
executors fetch ranges in parallel instead of one task pulling the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` with the rows of ``df`` (the database keeps Unicode and nulls)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               key: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read ``table``; with ``key`` the read is split into ``partitions`` ranges of it."""
    if key is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=partitions, properties=properties)


def round_trip(df: DataFrame, url: str, table: str, properties: dict[str, str], key: str,
               partitions: int = 4) -> DataFrame:
    """Write ``df`` to ``table``, then read it back split on the numeric ``key``."""
    write_table(df, url, table, properties)
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return read_table(df.sparkSession, url, table, properties, key, lo, hi, partitions).select(*df.columns)
