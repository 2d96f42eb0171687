"""Values stored in the wrong unit: about 1000 times too large.

A value is judged against its own series: the same column of the same country
(and energy type) in the years around it. The value under judgement takes no part
in the median it is compared with, so a single error cannot hide itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from carbonlens.functions.names import quote
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import RawTables

#: Country, year and energy type columns of each yearly table.
SERIES = {"energy_co2": ("Country", "Year", "Energy_type"), "energy_wide": ("country", "year", None), "co2_wide": ("country", "year", None)}
NEIGHBOUR_YEARS, LEAST_NEIGHBOURS, LIMIT, UNIT = 5, 3, 100, 1000.0


def measures(df: DataFrame) -> list[str]:
    """The double columns that hold amounts; changes and growth rates may jump."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)
            and "change" not in f.name.lower() and "growth" not in f.name.lower()]


def unit_errors(df: DataFrame, country: str, year: str, energy_type: str | None = None) -> DataFrame:
    """One row per value of ``df`` that exceeds 100 times the median of its neighbours.

    Neighbours are the series' positive values of the five years before and the
    five after; fewer than three judge nothing. Of several values in one year the
    largest counts. Rows without a year are left out.
    """
    kind = F.col(energy_type) if energy_type else F.lit(None).cast("string")
    rows = df.select(F.col(country).alias("country"), kind.alias("energy_type"), F.col(year).cast("int").alias("year"), *map(quote, measures(df)))
    values = rows.unpivot(["country", "energy_type", "year"], measures(df), "column_name", "value")
    series = ["column_name", "country", "energy_type"]
    yearly = values.where((F.col("value") > 0) & F.col("year").isNotNull()).groupBy(*series, "year").agg(F.max("value").alias("value"))
    around = Window.partitionBy(*series).orderBy("year")
    near = F.array_sort(F.concat(F.collect_list("value").over(around.rangeBetween(-NEIGHBOUR_YEARS, -1)),
                                 F.collect_list("value").over(around.rangeBetween(1, NEIGHBOUR_YEARS))))
    judged = yearly.withColumn("near", near).where(F.size("near") >= LEAST_NEIGHBOURS)
    middle = F.expr("(near[(size(near) - 1) div 2] + near[size(near) div 2]) / 2")
    return judged.where(F.col("value") > LIMIT * middle).select(*series, "year", "value", (F.col("value") / UNIT).alias("repaired"))


def corrected(df: DataFrame, errors: DataFrame, country: str, year: str, energy_type: str | None = None) -> DataFrame:
    """``df`` with each wrong value divided by 1000, in repeated rows too; all other cells stay."""
    fixes = errors.groupBy(F.col("country").alias("__country"), F.col("energy_type").alias("__type"), F.col("year").alias("__year")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("__wrong"))
    same = (F.col(country) == F.col("__country")) & (F.col(year) == F.col("__year"))
    if energy_type:
        same &= F.col(energy_type) == F.col("__type")
    wrong = {c: F.col("__wrong")[c] for c in measures(df)}
    return df.join(fixes, same, "left").select(*(
        F.when(F.col(quote(c)) == wrong[c], F.col(quote(c)) / UNIT).otherwise(F.col(quote(c))).alias(c) if c in wrong else F.col(quote(c))
        for c in df.columns))


def run_repair_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all wrong values of the yearly tables, store them, and store corrected copies of the tables."""
    raw, store, found = RawTables(spark, data_dir), TableStore.for_session(spark), []
    for name, columns in SERIES.items():
        table = raw.stored(name)
        errors = store.write_parquet(unit_errors(table, *columns), f"{name}_unit_errors")
        store.write_parquet(corrected(table, errors, *columns), f"{name}_corrected")
        found.append(errors.select(F.lit(name).alias("table_name"), *errors.columns))
    return reduce(DataFrame.unionByName, found)
