"""The star schema: clean long and wide tables, three dimensions, six facts.

Every builder is a function from DataFrames to a DataFrame, so the plan for
each table stays one lazy Catalyst plan from the raw scans to the output.
``Warehouse`` wires the builders to the raw tables of one data folder and
memoises the intermediate DataFrames (lazily; nothing is computed until an
action runs).

Dimension joins are left to the optimizer: the source and region dimensions
are literal tables of fixed size and are broadcast explicitly; the country
dimension grows with the data and is broadcast by AQE only while its
measured size is under the threshold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import names
from carbonlens.functions.numeric import TWH_PER_QUAD
from carbonlens.operators.reshape import dense_ids, unpivot_groups
from carbonlens.operators.rows import distinct_rows, keep_greatest, keep_least
from carbonlens.sources import schemas
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import RawTables

# The energy sources of the source dimension, in name order; idSource is the
# position in this list.
SOURCES = [
    "all_energy_types", "biomass", "coal", "cogeneration", "gas", "geothermal", "hydro",
    "nuclear", "oil", "other", "other_renewables", "petcoke", "renewables", "solar",
    "storage", "waste", "wave and tidal", "wind",
]
ALL_SOURCES = "all_energy_types"
# Sources that are sums of other sources; sums over sources leave them out.
TOTAL_SOURCES = ("all_energy_types", "renewables")

# The regions of the region dimension; idRegion is the position in this list.
REGIONS = [
    "Africa", "Asia", "Central America", "Europe", "North America", "Oceania",
    "South America", "World", "G20 (Ember)",
]
WORLD = "World"
G20 = "G20 (Ember)"

FIRST_YEAR = 1980
MEASURES = ["consumptionElectricity", "productionElectricity", "energyPerCapita", "elecPerCapita"]


# ---------------------------------------------------------------- cleaning

def _rounded(expr: str) -> str:
    """SQL for ``expr`` rounded to 3 decimals, halves to even (as ``functions.numeric.round_half_even``)."""
    return f"rint(({expr}) * 1000.0) / 1000.0"


def clean_energy_co2(energy_co2: DataFrame, aliases: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """energy_co2 as a long table from ``first_year``: TWh, rounded, canonical names.

    One row per input row (repeats kept); null measures become 0; energy is
    converted from quads to TWh; every measure is rounded to 3 decimals,
    halves to even. The projection is one SQL select list.
    """
    twh = f"{TWH_PER_QUAD!r}D"
    df = energy_co2.where(F.col("Year") >= first_year).selectExpr(
        "CAST(_c0 AS BIGINT) AS rowIndex", "Country AS country", "Energy_type AS source",
        "CAST(Year AS INT) AS year",
        f"{_rounded(f'coalesce(Energy_consumption, 0D) * {twh}')} AS consumptionElectricity",
        f"{_rounded(f'coalesce(Energy_production, 0D) * {twh}')} AS productionElectricity",
        f"{_rounded('coalesce(GDP, 0D)')} AS gdp",
        f"{_rounded('coalesce(Population, 0D)')} AS population",
        f"{_rounded('coalesce(Energy_intensity_per_capita, 0D)')} AS intensityPerCapita",
        f"{_rounded('coalesce(Energy_intensity_by_GDP, 0D)')} AS intensityByGDP",
        f"{_rounded('coalesce(CO2_emission, 0D)')} AS co2emissions")
    df = names.canonicalize(df, "country", aliases, names.COUNTRY_OR_REGION)
    return names.canonicalize(df, "source", aliases, names.SOURCE)


def clean_energy_wide(energy_wide: DataFrame, aliases: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """The wide energy table cut to 44 columns, repeats removed, zero-filled, from ``first_year``.

    Repeats are removed before the zero fill, so rows that differed only by
    null against 0 both stay. Commas in names become spaces, population
    becomes a whole number, names are mapped to canonical spellings.
    """
    df = distinct_rows(energy_wide.select(*schemas.CLEAN_WIDE_COLUMNS)).where(F.col("year") >= first_year)
    df = df.selectExpr(*[
        "regexp_replace(country, ',', ' ') AS country" if c == "country"
        else "CAST(coalesce(population, 0D) AS BIGINT) AS population" if c == "population"
        else "year" if c == "year"
        else f"coalesce({c}, 0D) AS {c}" for c in schemas.CLEAN_WIDE_COLUMNS])
    return names.canonicalize(df, "country", aliases, names.COUNTRY_OR_REGION)


# ---------------------------------------------------------------- dimensions

def dim_source(spark: SparkSession) -> DataFrame:
    """The 18 energy sources with ids in name order."""
    return spark.createDataFrame(list(enumerate(SOURCES)), schemas.DIM_SOURCE)


def dim_region(spark: SparkSession) -> DataFrame:
    """The 9 regions with ids in list order (so G20 (Ember) is 8)."""
    return spark.createDataFrame(list(enumerate(REGIONS)), schemas.DIM_REGION)


def listed(df: DataFrame, column: str, country_codes: DataFrame) -> DataFrame:
    """Rows whose ``column`` is a listed country (a semi join)."""
    codes = country_codes.selectExpr("country AS __listed")
    return df.join(codes, F.expr(f"{names.quote(column)} = __listed"), "left_semi")


def dim_country(energy_wide: DataFrame, country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listed countries found in the wide energy table, ids by code-point order of name.

    iso_code is the smallest non-null code the wide table gives the country.
    """
    named = names.canonicalize(energy_wide.select("country", "iso_code"), "country", aliases, names.COUNTRY)
    members = (listed(named, "country", country_codes)
               .groupBy("country").agg(F.min("iso_code").alias("iso_code")))
    return dense_ids(members, ["country"], "idCountry").select("idCountry", "iso_code", "country")


def extend_dim_country(previous: DataFrame, energy_wide: DataFrame, country_codes: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """The country dimension after a new load, with every existing id kept.

    Members of ``previous`` keep their id and ISO code. Countries that the
    new load adds get ids after the largest existing one (from 0 when there
    is none), in code-point order of name. ``is_new`` marks them. Members are
    never dropped, so facts loaded earlier keep their dimension rows.
    """
    current = dim_country(energy_wide, country_codes, aliases).select("iso_code", "country")
    old = previous.select("idCountry", "iso_code", "country")
    fresh = current.join(old.select("country"), "country", "left_anti")
    start = old.agg(F.coalesce(F.max("idCountry") + 1, F.lit(0)).alias("__start"))
    # One row (the next free id) attached with a broadcast join on a constant key.
    numbered = dense_ids(fresh, ["country"], "__n").withColumn("__one", F.lit(1)).join(
        F.broadcast(start.withColumn("__one", F.lit(1))), "__one")
    added = numbered.select((F.col("__n") + F.col("__start")).cast("int").alias("idCountry"), "iso_code",
                            "country", F.lit(True).alias("is_new"))
    return old.select("idCountry", "iso_code", "country", F.lit(False).alias("is_new")).unionByName(added)


def attach_id(df: DataFrame, column: str, dim: DataFrame, dim_name: str, dim_id: str,
              id_name: str | None = None, broadcast: bool = False) -> DataFrame:
    """Swap a name for its surrogate id; rows without a dimension row are dropped."""
    d = dim.selectExpr(f"{dim_name} AS __name", f"{dim_id} AS {id_name or dim_id}")
    if broadcast:
        d = F.broadcast(d)
    return df.join(d, F.expr(f"{names.quote(column)} = __name"), "inner").drop("__name")


# ---------------------------------------------------------------- facts

def first_per_key(clean_co2: DataFrame, keys=("country", "year", "source")) -> DataFrame:
    """The row with the smallest rowIndex per key."""
    return keep_least(clean_co2, list(keys), ["rowIndex"])


def fact_emission(clean_co2: DataFrame, country_codes: DataFrame, countries: DataFrame,
                  sources: DataFrame) -> DataFrame:
    """CO2 (Mt) by country, year and source; the all-sources total stays beside its parts."""
    rows = first_per_key(listed(clean_co2, "country", country_codes)
                         .select("rowIndex", "country", "year", "source", "co2emissions"))
    rows = attach_id(rows, "country", countries, "country", "idCountry")
    rows = attach_id(rows, "source", sources, "source", "idSource", broadcast=True)
    return rows.select("idCountry", "year", "idSource", "co2emissions")


def fact_plant(plants_raw: DataFrame, aliases: DataFrame, countries: DataFrame,
               sources: DataFrame) -> DataFrame:
    """One row per country and plant name, with fuel id and parsed coordinates."""
    return kept_plants(plants_raw, aliases, countries, sources).select("idCountry", "idPrimaryFuel", "namePlant", "latitude", "longitude")


def kept_plants(plants_raw: DataFrame, aliases: DataFrame, countries: DataFrame, sources: DataFrame) -> DataFrame:
    """The plants of the plant fact, with the id of the raw row that each comes from.

    Per (idCountry, namePlant) the row with the smallest gppd_idnr wins, so
    exact repeats and later moved copies vanish.
    """
    from carbonlens.functions.numeric import parse_plain_decimal

    df = plants_raw.where(F.col("name").isNotNull()).select(
        "country_long", F.col("name").alias("namePlant"), "gppd_idnr",
        F.lower("primary_fuel").alias("fuel"),
        parse_plain_decimal(F.col("latitude")).alias("latitude"),
        parse_plain_decimal(F.col("longitude")).alias("longitude"))
    df = names.canonicalize(df, "country_long", aliases, names.COUNTRY)
    df = attach_id(df, "country_long", countries, "country", "idCountry")
    df = attach_id(df, "fuel", sources, "source", "idSource", "idPrimaryFuel", broadcast=True)
    return keep_least(df.select("idCountry", "namePlant", "gppd_idnr", "idPrimaryFuel", "latitude", "longitude"),
                      ["idCountry", "namePlant"], ["gppd_idnr"])


def one_row_per_year(clean_wide: DataFrame, key: str = "country") -> DataFrame:
    """One wide row per (key, year): greatest generation, then demand, then population."""
    order = ["electricity_generation", "electricity_demand", "population"]
    rest = [c for c in clean_wide.columns if c not in (key, "year", *order)]
    return keep_greatest(clean_wide, [key, "year"], order + rest)


def co2_per_capita_by_name(co2_wide: DataFrame, aliases: DataFrame, domains,
                           first_year: int | None = None) -> DataFrame:
    """Greatest non-null co2_per_capita per canonical name and year."""
    df = co2_wide.select("country", "year", "co2_per_capita")
    if first_year is not None:
        df = df.where(F.col("year") >= first_year)
    df = names.canonicalize(df, "country", aliases, domains)
    return df.groupBy("country", "year").agg(F.max("co2_per_capita").alias("co2PerCapita"))


def fact_population(clean_wide: DataFrame, co2_wide: DataFrame, aliases: DataFrame,
                    countries: DataFrame) -> DataFrame:
    """Electricity demand, generation, population and CO2 per capita by country and year."""
    rows = clean_wide.select("country", "year", "electricity_generation", "electricity_demand", "population")
    rows = attach_id(rows, "country", countries, "country", "idCountry")
    rows = one_row_per_year(rows.drop("country"), key="idCountry")
    per_capita = co2_per_capita_by_name(co2_wide, aliases, names.COUNTRY)
    per_capita = attach_id(per_capita, "country", countries, "country", "idCountry").drop("country")
    out = rows.join(per_capita, ["idCountry", "year"], "left")
    return out.select("idCountry", "year",
                      F.col("electricity_demand").alias("electricityDemand"),
                      F.col("electricity_generation").alias("electricityGeneration"),
                      F.col("population").cast("long").alias("population"),
                      F.coalesce(F.col("co2PerCapita"), F.lit(0.0)).alias("co2PerCapita"))


def unpivot_sources(wide_rows: DataFrame, key: str) -> DataFrame:
    """Nine source rows per wide row with the four warehouse measures."""
    return unpivot_groups(wide_rows, [key, "year"], schemas.WIDE_SOURCES, MEASURES)


def patch_from_fallback(facts: DataFrame, fallback: DataFrame, keys: list[str]) -> DataFrame:
    """Where consumption and production are both 0, take both from ``fallback``.

    ``fallback`` must be unique on ``keys``. Without a fallback row the zeros
    stay; other columns and the row count do not change.
    """
    fb = fallback.select(*keys, F.col("consumptionElectricity").alias("__fc"),
                         F.col("productionElectricity").alias("__fp"))
    joined = facts.join(fb, keys, "left")
    both_zero = (F.col("consumptionElectricity") == 0) & (F.col("productionElectricity") == 0)
    patched = {
        "consumptionElectricity": F.when(both_zero, F.coalesce("__fc", "consumptionElectricity"))
        .otherwise(F.col("consumptionElectricity")),
        "productionElectricity": F.when(both_zero, F.coalesce("__fp", "productionElectricity"))
        .otherwise(F.col("productionElectricity")),
    }
    return joined.select(*[patched[c].alias(c) if c in patched else F.col(c) for c in facts.columns])


def fact_source_country(clean_wide: DataFrame, clean_co2: DataFrame, countries: DataFrame,
                        sources: DataFrame) -> DataFrame:
    """Energy by country, year and source, unpivoted; both-zero gaps patched from energy_co2."""
    rows = attach_id(clean_wide, "country", countries, "country", "idCountry").drop("country")
    rows = unpivot_sources(one_row_per_year(rows, key="idCountry"), "idCountry")
    fallback = first_per_key(clean_co2.where(F.col("source") != ALL_SOURCES)
                             .select("rowIndex", "country", "year", "source",
                                     "consumptionElectricity", "productionElectricity"))
    fallback = attach_id(fallback, "country", countries, "country", "idCountry").drop("country", "rowIndex")
    rows = patch_from_fallback(rows, fallback, ["idCountry", "year", "source"])
    rows = attach_id(rows, "source", sources, "source", "idSource", broadcast=True)
    return rows.select("idCountry", "year", "idSource", *MEASURES)


def _region_rows(clean_wide: DataFrame, regions: DataFrame) -> DataFrame:
    return attach_id(clean_wide, "country", regions, "region", "idRegion", broadcast=True).drop("country")


def fact_emission_region(clean_wide: DataFrame, co2_wide: DataFrame, aliases: DataFrame,
                         regions: DataFrame) -> DataFrame:
    """Population, power-sector greenhouse gas and CO2 per capita by region and year."""
    rows = _region_rows(clean_wide.select("country", "year", "electricity_generation", "electricity_demand",
                                          "population", "greenhouse_gas_emissions"), regions)
    rows = one_row_per_year(rows, key="idRegion")
    per_capita = co2_per_capita_by_name(co2_wide, aliases, names.COUNTRY_OR_REGION, FIRST_YEAR)
    per_capita = attach_id(per_capita, "country", regions, "region", "idRegion", broadcast=True).drop("country")
    out = rows.join(per_capita, ["idRegion", "year"], "left")
    return out.select("idRegion", "year", F.col("population").cast("long").alias("population"),
                      F.col("greenhouse_gas_emissions").alias("co2emissions"),
                      F.coalesce(F.col("co2PerCapita"), F.lit(0.0)).alias("co2PerCapita"))


def fact_source_region(clean_wide: DataFrame, regions: DataFrame, sources: DataFrame) -> DataFrame:
    """Energy by region, year and source, unpivoted from the wide table, not patched."""
    rows = unpivot_sources(one_row_per_year(_region_rows(clean_wide, regions), key="idRegion"), "idRegion")
    rows = attach_id(rows, "source", sources, "source", "idSource", broadcast=True)
    return rows.select("idRegion", "year", "idSource", *MEASURES)


# ---------------------------------------------------------------- wiring

class Warehouse:
    """The star schema of one data folder, as lazy DataFrames."""

    TABLES = ["dim_country", "dim_source", "dim_region", "fact_emission", "fact_plant",
              "fact_population", "fact_source_country", "fact_emission_region", "fact_source_region"]

    def __init__(self, spark: SparkSession, data_dir: str | None = None, raw: RawTables | None = None):
        """``raw``: the raw tables by name, if they do not come from ``data_dir`` as they are."""
        self.spark = spark
        self.raw = raw or RawTables(spark, data_dir)

    @cached_property
    def aliases(self) -> DataFrame:
        return self.raw.name_aliases

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.raw.country_codes

    @cached_property
    def clean_energy_co2(self) -> DataFrame:
        return clean_energy_co2(self.raw.energy_co2, self.aliases)

    @cached_property
    def clean_energy_wide(self) -> DataFrame:
        return clean_energy_wide(self.raw.energy_wide, self.aliases)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dim_country(self.raw.energy_wide, self.country_codes, self.aliases)

    @cached_property
    def dim_source(self) -> DataFrame:
        return dim_source(self.spark)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dim_region(self.spark)

    @cached_property
    def fact_emission(self) -> DataFrame:
        return fact_emission(self.clean_energy_co2, self.country_codes, self.dim_country, self.dim_source)

    @cached_property
    def fact_plant(self) -> DataFrame:
        return fact_plant(self.raw.plants_raw, self.aliases, self.dim_country, self.dim_source)

    @cached_property
    def fact_population(self) -> DataFrame:
        return fact_population(self.clean_energy_wide, self.raw.co2_wide, self.aliases, self.dim_country)

    @cached_property
    def fact_source_country(self) -> DataFrame:
        return fact_source_country(self.clean_energy_wide, self.clean_energy_co2, self.dim_country,
                                   self.dim_source)

    @cached_property
    def fact_emission_region(self) -> DataFrame:
        return fact_emission_region(self.clean_energy_wide, self.raw.co2_wide, self.aliases, self.dim_region)

    @cached_property
    def fact_source_region(self) -> DataFrame:
        return fact_source_region(self.clean_energy_wide, self.dim_region, self.dim_source)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # Named views of the facts, the shape the indicators read.
    def emission_named(self) -> DataFrame:
        """fact_emission with country and source names."""
        return (self.fact_emission
                .join(self.dim_country.select("idCountry", "country"), "idCountry")
                .join(F.broadcast(self.dim_source), "idSource"))

    def source_country_named(self) -> DataFrame:
        return (self.fact_source_country
                .join(self.dim_country.select("idCountry", "country"), "idCountry")
                .join(F.broadcast(self.dim_source), "idSource"))

    def population_named(self) -> DataFrame:
        return self.fact_population.join(self.dim_country.select("idCountry", "country"), "idCountry")


#: What identifies a row of each table, apart from surrogate ids of the row itself.
TABLE_KEYS = {
    "dim_country": ["country"], "dim_source": ["source"], "dim_region": ["region"],
    "fact_emission": ["idCountry", "year", "idSource"], "fact_plant": ["idCountry", "namePlant"], "fact_population": ["idCountry", "year"],
    "fact_source_country": ["idCountry", "year", "idSource"], "fact_emission_region": ["idRegion", "year"],
    "fact_source_region": ["idRegion", "year", "idSource"],
}


def store_warehouse(wh: Warehouse, store: TableStore) -> dict[str, DataFrame]:
    """Write the nine tables of ``wh``, make them current together, and let ``wh`` read what was written.

    The dimensions are written first and the facts are built from them, so every
    fact id has its dimension row. Readers see the previous version of all tables
    until the last one is written.
    """
    # The two clean tables feed several facts each: computed once per build.
    wh.clean_energy_co2 = wh.clean_energy_co2.persist()
    wh.clean_energy_wide = wh.clean_energy_wide.persist()
    written: dict[str, tuple[str, DataFrame]] = {}

    def write(name: str) -> None:
        written[name] = store.write_version(wh.table(name), name)

    try:
        for name in Warehouse.TABLES[:3]:
            write(name)
            setattr(wh, name, written[name][1])
        # The facts depend only on the written dimensions and the clean tables:
        # their writes are independent Spark jobs and are submitted together.
        with ThreadPoolExecutor(max_workers=6) as pool:
            list(pool.map(write, Warehouse.TABLES[3:]))
    finally:
        wh.clean_energy_co2.unpersist()
        wh.clean_energy_wide.unpersist()
    store.write_csv(wh.dim_country, "dim_country_csv", single_file=True)
    for name in Warehouse.TABLES:
        path, df = written[name]
        setattr(wh, name, df)
        store.publish(name, path, df)
    return {name: df for name, (_, df) in written.items()}


def build_warehouse(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store all nine tables; report each table's row count, taken from what was written."""
    stored = store_warehouse(Warehouse(spark, data_dir), store or TableStore.for_session(spark))
    return reduce(DataFrame.unionByName, (stored[name].selectExpr(f"'{name}' AS table_name", "count(*) AS rows") for name in Warehouse.TABLES))


def compare_versions(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two versions of a table, matched by key; other columns compare with nulls equal."""
    side = lambda df, name: df.select(*keys, F.struct(*[F.col(c) for c in sorted(df.columns) if c not in keys]).alias(name))
    old, new = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    same = F.col("__old").eqNullSafe(F.col("__new"))
    return side(before, "__old").join(side(after, "__new"), keys, "full").agg(
        F.count_if(old).alias("rows_before"), F.count_if(~old).alias("inserted"), F.count_if(old & new & ~same).alias("changed"),
        F.count_if(old & new & same).alias("unchanged"), F.count_if(new).alias("rows_after"))


def refresh_warehouse(wh: Warehouse, store: TableStore) -> DataFrame:
    """Bring the stored star schema up to a new delivery and report the changes per table.

    ``wh`` holds the new delivery; ``store`` has the nine tables of an earlier
    one. Countries keep their ids and new ones get ids after the greatest, so all
    facts use ids that earlier readers know.
    """
    before = {name: store.current(name) for name in Warehouse.TABLES}
    wh.dim_country = extend_dim_country(before["dim_country"], wh.raw.energy_wide, wh.country_codes, wh.aliases).drop("is_new")
    after = store_warehouse(wh, store)
    changes = (compare_versions(before[name], after[name], TABLE_KEYS[name]).select(F.lit(name).alias("table_name"), "*") for name in Warehouse.TABLES)
    return reduce(DataFrame.unionByName, changes)
