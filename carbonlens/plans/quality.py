"""Data quality: profiles, naming, domain repair, imputation, quarantine, checks.

Each check is one or two aggregations over the table it inspects; reports
hold one row per failing value or key, never the pairs of rows behind them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions import names
from carbonlens.functions.numeric import PLAIN_DECIMAL, ratio, repair_decimal
from carbonlens.operators.reshape import dense_ids
from carbonlens.operators.scan import number_within
from carbonlens.plans.warehouse import ALL_SOURCES, SOURCES, WORLD, Warehouse, first_per_key, listed
from carbonlens.sources import schemas
from carbonlens.sources.store import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, TableStore
from carbonlens.sources.tables import RawTables

MISSING_TEXT = "Sin datos"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- profiles

def sql_type(dtype: T.DataType) -> str:
    """Lower-case SQL name of a column type; timestamps without zone read as timestamp."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, type and non-null count of every column, one scan per table."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        counts = df.selectExpr("count(1) AS __rows",
                               *[f"count({names.quote(f.name)}) AS __nn{i}" for i, f in enumerate(fields)])
        rows = [f"named_struct('column_name', '{f.name}', 'position', {i + 1}, "
                f"'data_type', '{sql_type(f.dataType)}', 'row_count', __rows, 'non_null', __nn{i})"
                for i, f in enumerate(fields)]
        parts.append(counts.selectExpr(f"'{table}' AS table_name", f"inline(array({', '.join(rows)}))"))
    return union_all(parts)


NAME_COLUMNS = [("energy_co2", "Country"), ("energy_wide", "country"), ("co2_wide", "country"),
                ("plants_raw", "country_long"), ("energy_deltas", "country")]


def unmatched_names(tables: dict[str, DataFrame], country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw names that are not listed countries after alias mapping, with row counts.

    Each table is first reduced to one row per distinct name, so the mapping
    and the membership test run on names, not on rows.
    """
    parts = []
    for table, column in NAME_COLUMNS:
        counts = (tables[table].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("rows")))
        mapped = names.canonicalize(counts, "name", aliases, names.COUNTRY_OR_REGION, output="__canonical")
        codes = country_codes.select(F.col("country").alias("__listed"))
        missing = mapped.join(codes, F.col("__canonical") == F.col("__listed"), "left_anti")
        parts.append(missing.select(F.lit(table).alias("table_name"), "name", "rows"))
    return union_all(parts)


def name_mapping(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """(table, position, old name, new name) for every column; fails on a collision."""
    rows = []
    for table, df in tables.items():
        seen: dict[str, str] = {}
        for i, old in enumerate(df.columns):
            new = names.snake_case(old)
            if new in seen:
                raise ValueError(f"{table}: columns {seen[new]!r} and {old!r} both become {new!r}")
            seen[new] = old
            rows.append((table, i + 1, old, new))
    return rows


def normalize_names(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Rename every column of every table to snake case, write the renamed tables, report the mapping."""
    mapping = name_mapping(tables)
    for table, df in tables.items():
        new = [n for t, _, _, n in mapping if t == table]
        store.write_parquet(df.toDF(*new), f"{table}_normalized")
    return spark.createDataFrame(mapping, "table_name string, position int, old_name string, new_name string")


# ---------------------------------------------------------------- plants

def distinct_plants(plants_raw: DataFrame) -> DataFrame:
    """One row per gppd_idnr (rows sharing an id are copies)."""
    return plants_raw.dropDuplicates(["gppd_idnr"])


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def repair_domain(plants_raw: DataFrame) -> DataFrame:
    """Coordinates, capacity and year parsed to numbers; values outside their domain nulled."""
    p = distinct_plants(plants_raw)
    lat, lon = repair_decimal(F.col("latitude")), repair_decimal(F.col("longitude"))
    cap, year = repair_decimal(F.col("capacity_mw")), repair_decimal(F.col("commissioning_year"))
    out = p.select(
        "gppd_idnr",
        F.when(lat.between(-90, 90), lat).alias("latitude"),
        F.when(lon.between(-180, 180), lon).alias("longitude"),
        F.when(cap >= 0, cap).alias("capacity_mw"),
        year.try_cast("int").alias("commissioning_year"),
        *[F.col(c).try_cast("double").alias(f"__raw_{c}")
          for c in ("latitude", "longitude", "capacity_mw", "commissioning_year")])
    repaired = reduce(lambda a, b: a | b, [
        _differs(F.col(c).cast("double"), F.col(f"__raw_{c}"))
        for c in ("latitude", "longitude", "capacity_mw", "commissioning_year")])
    return out.select("gppd_idnr", "latitude", "longitude", "capacity_mw", "commissioning_year",
                      repaired.alias("repaired"))


def impute_strings(df: DataFrame, token: str = MISSING_TEXT) -> DataFrame:
    """Null or exactly empty text becomes ``token``; all other text is kept byte for byte."""
    def fill(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(token)).otherwise(F.col(c)).alias(c)
    return df.select(*[fill(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def plant_reasons(plants_raw: DataFrame, country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct plants with an array of the rules each one breaks (empty when none)."""
    p = distinct_plants(plants_raw)
    p = names.canonicalize(p, "country_long", aliases, names.COUNTRY, output="__country")
    codes = country_codes.select(F.col("country").alias("__listed"), F.lit(True).alias("__is_listed"))
    p = p.join(codes, F.col("__country") == F.col("__listed"), "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_coords = (~F.coalesce(lat.rlike(PLAIN_DECIMAL) & lon.rlike(PLAIN_DECIMAL), F.lit(False))
                  | ~F.coalesce(lat.try_cast("double").between(-90, 90), F.lit(False))
                  | ~F.coalesce(lon.try_cast("double").between(-180, 180), F.lit(False)))
    checks = [
        ("bad_coordinates", bad_coords),
        ("missing_name", F.col("name").isNull()),
        ("unknown_country", F.col("__is_listed").isNull()),
        ("unknown_fuel", ~F.coalesce(F.lower("primary_fuel").isin(*SOURCES), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks)]))
    return p.select(*plants_raw.columns, reasons.alias("reasons"))


def quarantine_plants(plants_raw: DataFrame, country_codes: DataFrame, aliases: DataFrame,
                      store: TableStore) -> DataFrame:
    """Write good plants to the clean table and bad ones, with reasons, to quarantine."""
    checked = plant_reasons(plants_raw, country_codes, aliases).persist()
    try:
        store.write_parquet(checked.where(F.size("reasons") == 0).drop("reasons"), "plants_clean")
        bad = store.write_parquet(checked.where(F.size("reasons") > 0), "plants_quarantine")
    finally:
        checked.unpersist()
    return bad.select("gppd_idnr", "reasons")


def extract_dimension(plants_raw: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move the country name that depends on the ISO code into a dimension.

    Returns the dimension (one row per code, with how many distinct names the
    code carries) and the plant fact keyed by code without the name.
    """
    rows = plants_raw.where(F.col("country").isNotNull() & (F.col("country") != ""))
    rows = names.canonicalize(rows, "country_long", aliases, names.COUNTRY)
    per_code = rows.groupBy("country").agg(F.countDistinct("country_long").cast("int").alias("spellings"),
                                           F.min("country_long").alias("__name"))
    dim = dense_ids(per_code, ["country"], "id").select(
        "id", "country", F.when(F.col("spellings") == 1, F.col("__name")).alias("country_long"),
        "spellings", (F.col("spellings") == 1).alias("consistent"))
    fact = rows.drop("country_long")
    return dim, fact


# ---------------------------------------------------------------- energy tables

def impute_statistic(energy_wide: DataFrame) -> DataFrame:
    """Fill missing demand and generation with the country's mean over its other years.

    The means are an aggregate joined back, so a country with many rows does
    not pull them all into one task the way a window would.
    """
    rows = energy_wide.select("country", "year", "electricity_demand", "electricity_generation").distinct()
    means = rows.groupBy("country").agg(F.avg("electricity_demand").alias("__md"),
                                        F.avg("electricity_generation").alias("__mg"))
    out = rows.join(means, rows["country"].eqNullSafe(means["country"]), "left").drop(means["country"])
    return out.select(
        "country", "year",
        F.coalesce("electricity_demand", "__md").alias("electricity_demand"),
        F.coalesce("electricity_generation", "__mg").alias("electricity_generation"),
        (F.col("electricity_demand").isNull() & F.col("__md").isNotNull()).alias("imputed_demand"),
        (F.col("electricity_generation").isNull() & F.col("__mg").isNotNull()).alias("imputed_generation"))


def duplicate_keys(clean_co2: DataFrame, keys=("country", "year", "source")) -> DataFrame:
    """Rows whose key repeats, with the key's row count and a sequence by rowIndex.

    The count is an aggregate joined back; the numbering is a skew-safe
    ordered scan, so even a key holding a large share of the rows is
    numbered by many tasks.
    """
    keys = list(keys)
    rows = clean_co2.select("rowIndex", *keys)
    counts = (rows.groupBy(*[F.col(k).alias(f"__{k}") for k in keys])
              .agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") > 1))
    dup = rows.join(counts, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]).select(
        "rowIndex", *keys, "key_rows")
    return number_within(dup, keys, ["rowIndex"], "seq").select("rowIndex", *keys, "key_rows", "seq")


def _failing(df: DataFrame, check: str, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    members = dim.select(F.col(dim_column).alias("__member"))
    return (counts.join(members, F.col("value") == F.col("__member"), "left_anti")
            .select(F.lit(check).alias("check_name"), F.col("value").cast("string").alias("value"), "rows"))


def orphan_keys(wh: Warehouse) -> DataFrame:
    """Fact values with no dimension row, per check, with their row counts."""
    co2 = listed(wh.clean_energy_co2, "country", wh.country_codes)
    co2_wide = listed(names.canonicalize(wh.raw.co2_wide.select("country"), "country", wh.aliases,
                                         names.COUNTRY), "country", wh.country_codes)
    plants = names.canonicalize(wh.raw.plants_raw.select("country_long", "primary_fuel"), "country_long",
                                wh.aliases, names.COUNTRY)
    plants = plants.withColumn("primary_fuel", F.lower("primary_fuel"))
    return union_all([
        _failing(co2, "energy_co2.country", "country", wh.dim_country, "country"),
        _failing(co2, "energy_co2.source", "source", wh.dim_source, "source"),
        _failing(co2_wide, "co2_wide.country", "country", wh.dim_country, "country"),
        _failing(plants, "plants_raw.country_long", "country_long", wh.dim_country, "country"),
        _failing(plants, "plants_raw.primary_fuel", "primary_fuel", wh.dim_source, "source"),
    ])


def listed_per_capita(co2_wide: DataFrame, country_codes: DataFrame, aliases: DataFrame,
                      first_year: int | None = None) -> DataFrame:
    """co2_wide per-capita values of listed countries, repeats once, non-null."""
    df = co2_wide.select("country", "year", "co2_per_capita").where(F.col("co2_per_capita").isNotNull())
    if first_year is not None:
        df = df.where(F.col("year") >= first_year)
    df = names.canonicalize(df, "country", aliases, names.COUNTRY)
    return listed(df, "country", country_codes).distinct()


def flag_outliers(values: DataFrame, value: str = "co2_per_capita", by: str = "year", k: float = 1.5) -> DataFrame:
    """Outlier is 1 for normal, 0 outside the 1.5 IQR fences of its group.

    Quartiles are exact, interpolated at p * (n - 1); they are computed per
    group as an aggregate and joined back.
    """
    q = values.groupBy(by).agg(F.percentile(value, 0.25).alias("__q1"), F.percentile(value, 0.75).alias("__q3"))
    iqr = F.col("__q3") - F.col("__q1")
    outside = (F.col(value) < F.col("__q1") - k * iqr) | (F.col(value) > F.col("__q3") + k * iqr)
    return (values.join(q, by)
            .select(*[c for c in values.columns], F.when(outside, 0).otherwise(1).cast("int").alias("Outlier")))


def per_capita_quantiles(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per year, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most n / accuracy.
    """
    return values.groupBy("year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.percentile_approx("co2_per_capita", [0.5, 0.9], accuracy).alias("__q")
    ).select("year", "countries", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def world_reconciliation(clean_co2: DataFrame, country_codes: DataFrame) -> DataFrame:
    """World consumption against the sum over listed countries, per year and source."""
    rows = first_per_key(clean_co2.select("rowIndex", "country", "year", "source", "consumptionElectricity"))
    world = (rows.where(F.col("country") == WORLD)
             .select("year", "source", F.col("consumptionElectricity").alias("world_consumption")))
    countries = (listed(rows, "country", country_codes).groupBy("year", "source")
                 .agg(F.sum("consumptionElectricity").alias("__sum")))
    out = world.join(countries, ["year", "source"], "left")
    total = F.coalesce(F.col("__sum"), F.lit(0.0))
    return out.select("year", "source", "world_consumption", total.alias("countries_consumption"),
                      (F.col("world_consumption") - total).alias("difference"),
                      ratio(total, F.col("world_consumption")).alias("countries_share"))


PART_SOURCES = ["coal", "gas", "oil", "nuclear", "other_renewables"]


def source_total_check(clean_co2: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each listed country's all-sources total against the sum of its parts, per year."""
    rows = first_per_key(listed(clean_co2, "country", country_codes)
                         .select("rowIndex", "country", "year", "source", "consumptionElectricity"))
    per_year = rows.groupBy("country", "year").agg(
        F.max(F.when(F.col("source") == ALL_SOURCES, F.col("consumptionElectricity"))).alias("total"),
        F.count(F.when(F.col("source") == ALL_SOURCES, 1)).alias("__has_total"),
        F.coalesce(F.sum(F.when(F.col("source").isin(*PART_SOURCES), F.col("consumptionElectricity"))),
                   F.lit(0.0)).alias("parts"))
    out = per_year.where(F.col("__has_total") > 0)
    return out.select("country", "year", "total", "parts", (F.col("total") - F.col("parts")).alias("gap"),
                      ratio(F.col("total") - F.col("parts"), F.col("total")).alias("gap_share"))


CONTINENTS = ["Africa", "Asia", "Central America", "Europe", "North America", "Oceania", "South America"]


def tag_extracts(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each row with the array of extracts it belongs to (they overlap)."""
    codes = country_codes.select(F.col("country").alias("__listed"), F.lit(True).alias("__is_listed"))
    tagged = df.join(codes, F.col("country") == F.col("__listed"), "left")
    tags = F.array_compact(F.array(
        F.when(F.col("__is_listed"), F.lit("country")),
        F.when(F.col("__is_listed").isNull(), F.lit("non_country")),
        F.when(F.col("country").isin(*CONTINENTS), F.lit("continent")),
        F.when(F.col("country") == WORLD, F.lit("world")),
        F.when(F.col("country") == "G20 (Ember)", F.lit("g20"))))
    return tagged.select(*df.columns, F.explode(tags).alias("extract"))


def geo_extracts(datasets: dict[str, DataFrame], country_codes: DataFrame, store: TableStore) -> DataFrame:
    """Write each extract of each dataset as a headed CSV folder; summarise them."""
    summaries = []
    for dataset, df in datasets.items():
        tagged = tag_extracts(df, country_codes)
        path = store.new_version_path(f"extracts_{dataset}")
        tagged.write.partitionBy("extract").options(**CSV_WRITE_OPTIONS).csv(path)
        written = store.spark.read.options(**CSV_READ_OPTIONS).schema(tagged.schema).csv(path)
        summaries.append(written.groupBy(F.lit(dataset).alias("dataset"), "extract", "country").agg(
            F.count(F.lit(1)).alias("rows"), F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year")))
    return union_all(summaries)


# ---------------------------------------------------------------- jobs

def _raw_tables(spark: SparkSession, data_dir: str, declared: bool = False) -> dict[str, DataFrame]:
    raw = RawTables(spark, data_dir)
    return {t: (getattr(raw, t) if declared else raw.stored(t)) for t in schemas.RAW_TABLES}


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raw_tables(spark, data_dir))


def run_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return unmatched_names(_raw_tables(spark, data_dir, declared=True), raw.country_codes, raw.name_aliases)


def run_normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_names(spark, _raw_tables(spark, data_dir), TableStore.for_session(spark))


def run_repair_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_domain(RawTables(spark, data_dir).plants_raw)


def run_impute_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_strings(RawTables(spark, data_dir).plants_raw)


def run_impute_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_statistic(RawTables(spark, data_dir).energy_wide)


def run_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quarantine_plants(raw.plants_raw, raw.country_codes, raw.name_aliases, TableStore.for_session(spark))


def run_extract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    store = TableStore.for_session(spark)
    dim, fact = extract_dimension(raw.plants_raw, raw.name_aliases)
    stored = store.write_parquet(dim, "plant_country_dim")
    store.write_parquet(fact, "plant_by_code")
    return stored


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(Warehouse(spark, data_dir).clean_energy_co2)


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_keys(Warehouse(spark, data_dir))


def run_flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return flag_outliers(listed_per_capita(raw.co2_wide, raw.country_codes, raw.name_aliases))


def run_per_capita_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return per_capita_quantiles(listed_per_capita(raw.co2_wide, raw.country_codes, raw.name_aliases, 1980))


def run_world_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return world_reconciliation(wh.clean_energy_co2, wh.country_codes)


def run_source_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return source_total_check(wh.clean_energy_co2, wh.country_codes)


def run_geo_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    datasets = {"energy_co2": wh.clean_energy_co2, "energy_wide": wh.clean_energy_wide}
    return geo_extracts(datasets, wh.country_codes, TableStore.for_session(spark))


# ---------------------------------------------------------------- capacity and reconciliation

def plant_capacity_by_fuel(plants_raw: DataFrame, aliases: DataFrame, countries: DataFrame,
                           sources: DataFrame) -> DataFrame:
    """Installed capacity per country and fuel, with each fuel's share of the country's capacity.

    One plant per gppd_idnr; capacity is the repaired capacity_mw (negative
    or unreadable values count as unknown); plants whose country or fuel has
    no dimension row are left out.
    """
    p = distinct_plants(plants_raw).select("country_long", F.lower("primary_fuel").alias("fuel"),
                                           repair_decimal(F.col("capacity_mw")).alias("__cap"))
    p = names.canonicalize(p, "country_long", aliases, names.COUNTRY)
    p = p.join(countries.selectExpr("country AS country_long"), "country_long", "left_semi")
    p = p.join(F.broadcast(sources.selectExpr("source AS fuel")), "fuel", "left_semi")
    per = p.groupBy(F.col("country_long").alias("country"), "fuel").agg(
        F.count(F.lit(1)).alias("plants"),
        F.sum(F.when(F.col("__cap") >= 0, F.col("__cap"))).alias("capacity_mw"))
    totals = per.groupBy("country").agg(F.sum("capacity_mw").alias("__total"))
    return per.join(totals, "country").select(
        "country", "fuel", "plants", "capacity_mw",
        ratio(F.lit(100.0) * F.col("capacity_mw"), F.col("__total")).alias("capacity_share_pct"))


def feed_vs_warehouse(current: DataFrame, emission_named: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Keys in both the feed's current state and the warehouse emission fact, with their CO2 side by side.

    ``differs`` is true when the two values are further apart than
    ``tolerance`` relative to the larger of 1 and the warehouse value.
    """
    feed_rows = current.select("country", "year", "source", F.col("co2emissions").alias("feed_co2"))
    wh_rows = emission_named.select("country", "year", "source", F.col("co2emissions").alias("warehouse_co2"))
    both = feed_rows.join(wh_rows, ["country", "year", "source"])
    diff = F.col("feed_co2") - F.col("warehouse_co2")
    limit = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("warehouse_co2"))
    return both.select("country", "year", "source", "feed_co2", "warehouse_co2", diff.alias("difference"),
                       F.coalesce(F.abs(diff) > limit, F.lit(True)).alias("differs"))


def run_plant_capacity_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return plant_capacity_by_fuel(wh.raw.plants_raw, wh.aliases, wh.dim_country, wh.dim_source)


def run_feed_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from carbonlens.plans.feed import latest_revision, valid_lines

    wh = Warehouse(spark, data_dir)
    current = latest_revision(valid_lines(wh.raw.energy_deltas, wh.country_codes, wh.aliases))
    return feed_vs_warehouse(current, wh.emission_named())
