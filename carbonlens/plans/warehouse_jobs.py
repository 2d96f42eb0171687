"""Jobs that build and store warehouse tables from a raw data folder.

Each job returns what it stored, read back from the new version, so the
returned rows are exactly the rows a reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.plans.warehouse import Warehouse, build_warehouse
from carbonlens.sources.store import TableStore


def run_clean_energy_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """energy_co2 cleaned into a long table (not stored)."""
    return Warehouse(spark, data_dir).clean_energy_co2


def run_clean_energy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide energy table cleaned to 44 columns (not stored)."""
    return Warehouse(spark, data_dir).clean_energy_wide


def run_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country dimension, stored as one headed CSV file and as a table."""
    store = TableStore.for_session(spark)
    dim = store.write_parquet(Warehouse(spark, data_dir).dim_country, "dim_country")
    store.write_csv(dim, "dim_country_csv", single_file=True)
    return dim.orderBy("country")


def _store_fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = TableStore.for_session(spark)
    return store.write_parquet(Warehouse(spark, data_dir).table(name), name)


def run_fact_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_emission")


def run_fact_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_plant")


def run_fact_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_population")


def run_fact_source_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_source_country")


def run_fact_emission_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_emission_region")


def run_fact_source_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_fact(spark, data_dir, "fact_source_region")


def run_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the nine tables; one row per table with its row count."""
    return build_warehouse(spark, data_dir)
