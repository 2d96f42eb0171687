"""Landing jobs: raw files into the lake as Parquet, and the first warehouse load.

Text is landed byte for byte: no canonical names, trimming or case change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators.rows import distinct_rows, fill_doubles
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import read_raw


def land_energy(energy_co2: DataFrame, first_year: int = 2018) -> DataFrame:
    """Drop the row index, zero-fill measures, remove repeats, keep years from ``first_year``.

    Repeats are removed after the zero fill, so rows that differed only by
    null against 0 become one. The year filter is on a column the fill does
    not touch, so it reaches the Parquet scan.
    """
    df = fill_doubles(energy_co2.drop("_c0"))
    return distinct_rows(df).where(F.col("Year") >= first_year)


def land_source(energy_wide: DataFrame) -> DataFrame:
    """Five columns of the wide table, zero-filled, every row kept."""
    cols = ["country", "year", "population", "primary_energy_consumption", "oil_consumption"]
    return fill_doubles(energy_wide.select(*cols))


def join_count(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of the inner join of two tables on one key, without building the pairs.

    Both sides are reduced to one count per key value first; the join then
    pairs counts, and the answer is the sum of their products. A key value
    that holds a third of each side costs two partial counts, not a product
    of rows.
    """
    a = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__a"))
    b = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__b"))
    pairs = a.join(b, "__k").agg(F.sum(F.col("__a") * F.col("__b")).alias("join_count"))
    return pairs.select(F.coalesce(F.col("join_count"), F.lit(0)).cast("long").alias("join_count"))


def run_lake_energy(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_session(spark)
    return store.write_parquet(land_energy(read_raw(spark, data_dir, "energy_co2")), "lake_energy")


def run_lake_source(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_session(spark)
    return store.write_parquet(land_source(read_raw(spark, data_dir, "energy_wide")), "lake_source")


def run_lake_plants(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The plant file copied unchanged, every column read as a string."""
    store = store or TableStore.for_session(spark)
    plants = read_raw(spark, data_dir, "plants_raw")
    return store.write_parquet(plants, "lake_plants")


JOIN_COUNT_SQL = """
WITH source_counts AS (
  SELECT country AS k, count(*) AS n FROM {source} WHERE country IS NOT NULL GROUP BY country),
energy_counts AS (
  SELECT Country AS k, count(*) AS n FROM {energy} WHERE Country IS NOT NULL GROUP BY Country)
SELECT CAST(coalesce(sum(s.n * e.n), 0) AS BIGINT) AS join_count
FROM source_counts s JOIN energy_counts e ON s.k = e.k
"""


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source and energy tables, count their join on country in SQL, store the count.

    The landed folders are registered as temporary views (named for this run)
    and the count is one SQL statement over them; it multiplies per-country
    row counts instead of building the pairs.
    """
    store = TableStore.for_session(spark)
    source = run_lake_source(spark, data_dir, store)
    energy = run_lake_energy(spark, data_dir, store)
    tag = store.run.replace("-", "_")
    source.withColumn("population", F.col("population").cast("double")).createOrReplaceTempView(f"lake_source_{tag}")
    energy.createOrReplaceTempView(f"lake_energy_{tag}")
    counted = spark.sql(JOIN_COUNT_SQL.format(source=f"lake_source_{tag}", energy=f"lake_energy_{tag}"))
    return store.write_parquet(counted, "warehouse_join_count")
