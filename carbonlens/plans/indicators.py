"""Dashboard indicators over the star schema.

Country totals use the all_energy_types rows; sums over sources leave out
all_energy_types and renewables, so a total is never added to its parts.
Every indicator aggregates the fact to country (or region) grain first and
only then joins or ranks, so joins and windows run on aggregated rows and
rankings over all countries touch one row per country.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.numeric import pct_change, ratio
from carbonlens.operators.reshape import rank_desc
from carbonlens.operators.rows import keep_least
from carbonlens.plans.quality import repair_domain
from carbonlens.plans.warehouse import ALL_SOURCES, G20, TOTAL_SOURCES, WORLD, Warehouse, kept_plants, store_warehouse
from carbonlens.sources.store import TableStore


def _years(df: DataFrame, first: int | None, last: int | None) -> DataFrame:
    if first is not None:
        df = df.where(F.col("year") >= first)
    if last is not None:
        df = df.where(F.col("year") <= last)
    return df


def _totals(emission_named: DataFrame) -> DataFrame:
    return emission_named.where(F.col("source") == ALL_SOURCES)


def _parts(named: DataFrame) -> DataFrame:
    return named.where(~F.col("source").isin(*TOTAL_SOURCES))


def top_n(df: DataFrame, value: str, n: int, name: str = "country") -> DataFrame:
    """The n rows with the largest ``value``, ties by ``name``; rank 1..n.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each partition
    keeps its n best), so only n rows per partition reach the final task.
    """
    top = df.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_emitters(emission_named: DataFrame, first_year: int = 2000, last_year: int = 2020,
                 n: int = 5) -> DataFrame:
    """The n countries with the most CO2 (Mt) over the years, all-sources rows only."""
    sums = (_years(_totals(emission_named), first_year, last_year)
            .groupBy("country").agg(F.sum("co2emissions").alias("co2emissions")))
    return top_n(sums, "co2emissions", n).select("rank", "country", "co2emissions")


def emissions_by_source(emission_named: DataFrame, first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Emissions and rank per source, over all countries and within each country."""
    rows = _years(_parts(emission_named), first_year, last_year)
    per_country = rows.groupBy("country", "source").agg(F.sum("co2emissions").alias("co2emissions"))
    overall = (per_country.groupBy("source").agg(F.sum("co2emissions").alias("co2emissions"))
               .select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("country"),
                       "source", "co2emissions"))
    by_country = per_country.select(F.lit("country").alias("scope"), "country", "source", "co2emissions")
    both = overall.unionByName(by_country)
    return both.select("scope", "country", "source", "co2emissions",
                       rank_desc(F.col("co2emissions"), ["scope", "country"]).alias("rank"))


def carbon_footprint_gap(population_named: DataFrame) -> DataFrame:
    """CO2 per capita against that year's population-weighted mean over all countries."""
    rows = population_named.where(F.col("population") > 0)
    means = rows.groupBy("year").agg(
        (F.sum(F.col("co2PerCapita") * F.col("population")) / F.sum("population")).alias("weighted_mean"))
    return (rows.join(means, "year")
            .select("country", "year", "co2PerCapita", "weighted_mean",
                    (F.col("co2PerCapita") - F.col("weighted_mean")).alias("gap")))


def kwh_per_capita(population_named: DataFrame) -> DataFrame:
    """Electricity demand per person in kWh, ranked within each year."""
    kwh = ratio(F.col("electricityDemand") * F.lit(1e9), F.col("population").cast("double"))
    rows = population_named.select("country", "year", kwh.alias("kwh_per_capita"))
    return rows.select("country", "year", "kwh_per_capita",
                       rank_desc(F.col("kwh_per_capita"), ["year"]).alias("rank"))


def production_gap(population_named: DataFrame) -> DataFrame:
    """Generation minus demand (TWh) per country and year."""
    return population_named.select(
        "country", "year", F.col("electricityGeneration").alias("generation"),
        F.col("electricityDemand").alias("demand"),
        (F.col("electricityGeneration") - F.col("electricityDemand")).alias("gap"))


def production_by_country_year(source_named: DataFrame) -> DataFrame:
    return (_parts(source_named).groupBy("country", "year")
            .agg(F.sum("productionElectricity").alias("production")))


def consumption_by_country_year(source_named: DataFrame) -> DataFrame:
    return (_parts(source_named).groupBy("country", "year")
            .agg(F.sum("consumptionElectricity").alias("consumption")))


def co2_per_kwh(emission_named: DataFrame, source_named: DataFrame) -> DataFrame:
    """Grams of CO2 per kWh produced: 1000 * Mt / TWh."""
    totals = _totals(emission_named).select("country", "year", "co2emissions")
    production = production_by_country_year(source_named)
    return (totals.join(production, ["country", "year"])
            .select("country", "year", "co2emissions", "production",
                    ratio(F.lit(1000.0) * F.col("co2emissions"), F.col("production")).alias("g_per_kwh")))


def population_vs_co2_growth(population_named: DataFrame) -> DataFrame:
    """Yearly growth of population beside that of CO2 per capita.

    The previous value is the same country's row of the year before, found by
    an equi-join on year - 1, so a missing year gives null instead of
    comparing across a gap.
    """
    cur = population_named.select("country", "year", "population", "co2PerCapita")
    prev = cur.select("country", (F.col("year") + 1).alias("year"),
                      F.col("population").alias("p0"), F.col("co2PerCapita").alias("c0"))
    return (cur.join(prev, ["country", "year"], "left")
            .select("country", "year",
                    pct_change(F.col("population").cast("double"), F.col("p0").cast("double"))
                    .alias("population_growth_pct"),
                    pct_change(F.col("co2PerCapita"), F.col("c0")).alias("co2_per_capita_growth_pct")))


def renewables_migration(source_named: DataFrame, y0: int = 2000, y1: int = 2020, n: int = 10) -> DataFrame:
    """Countries whose renewable share of consumption rose most between y0 and y1."""
    rows = source_named.where(F.col("year").isin(y0, y1))
    parts = ~F.col("source").isin(*TOTAL_SOURCES)
    shares = rows.groupBy("country", "year").agg(
        ratio(F.lit(100.0) * F.sum(F.when(F.col("source") == "renewables", F.col("consumptionElectricity"))),
              F.sum(F.when(parts, F.col("consumptionElectricity")))).alias("share"))
    wide = shares.groupBy("country").agg(
        F.max(F.when(F.col("year") == y0, F.col("share"))).alias("share_y0"),
        F.max(F.when(F.col("year") == y1, F.col("share"))).alias("share_y1"))
    changes = (wide.where(F.col("share_y0").isNotNull() & F.col("share_y1").isNotNull())
               .withColumn("change", F.col("share_y1") - F.col("share_y0")))
    return top_n(changes, "change", n).select("rank", "country", "share_y0", "share_y1", "change")


def covid_variation(source_named: DataFrame, y0: int = 2019, y1: int = 2020) -> DataFrame:
    """Absolute and percent change of consumption between y0 and y1, per country and source."""
    rows = source_named.where(F.col("year").isin(y0, y1))
    wide = rows.groupBy("country", "source").agg(
        F.max(F.when(F.col("year") == y0, F.col("consumptionElectricity"))).alias("consumption_y0"),
        F.max(F.when(F.col("year") == y1, F.col("consumptionElectricity"))).alias("consumption_y1"))
    change = F.col("consumption_y1") - F.col("consumption_y0")
    return wide.select("country", "source", "consumption_y0", "consumption_y1", change.alias("change"),
                       pct_change(F.col("consumption_y1"), F.col("consumption_y0")).alias("change_pct"))


def emission_growth(emission_named: DataFrame, base: int = 1990) -> DataFrame:
    """Growth of total emissions since ``base``, ranked."""
    totals = _totals(emission_named)
    per_country = totals.groupBy("country").agg(
        F.max(F.when(F.col("year") == base, F.col("co2emissions"))).alias("base_emissions"),
        F.max("year").alias("latest_year"),
        F.max_by("co2emissions", "year").alias("latest_emissions"))
    growth = pct_change(F.col("latest_emissions"), F.col("base_emissions"))
    out = per_country.withColumn("growth_pct", growth)
    return out.select("country", "base_emissions", F.col("latest_year").cast("int").alias("latest_year"),
                      "latest_emissions", "growth_pct", rank_desc(F.col("growth_pct")).alias("rank"))


def co2_per_capita_rank(population_named: DataFrame, emission_named: DataFrame, year: int = 2018) -> DataFrame:
    """Per-capita rank beside absolute rank for one year."""
    pc = population_named.where(F.col("year") == year).select("country", "co2PerCapita")
    ab = _totals(emission_named).where(F.col("year") == year).select("country", "co2emissions")
    both = pc.join(ab, "country")
    out = both.select("country", "co2PerCapita", "co2emissions",
                      rank_desc(F.col("co2PerCapita")).alias("per_capita_rank"),
                      rank_desc(F.col("co2emissions")).alias("absolute_rank"))
    return out.withColumn("rank_gap", (F.col("absolute_rank") - F.col("per_capita_rank")).cast("int"))


def paris_before_after(region_source_named: DataFrame, cut: int = 2016) -> DataFrame:
    """Mean yearly consumption by continent and source, before and from ``cut``."""
    rows = region_source_named.where(~F.col("region").isin(WORLD, G20))
    out = rows.groupBy("region", "source").agg(
        F.avg(F.when(F.col("year") < cut, F.col("consumptionElectricity"))).alias("mean_before"),
        F.avg(F.when(F.col("year") >= cut, F.col("consumptionElectricity"))).alias("mean_after"))
    return out.withColumn("change", F.col("mean_after") - F.col("mean_before"))


def plants_vs_emissions(plants_named: DataFrame, emission_named: DataFrame, first_year: int = 2000,
                        last_year: int = 2020) -> DataFrame:
    """Plant count beside summed emissions and emissions per plant, per country.

    Both sides are aggregated to one row per country before the join.
    """
    plants = plants_named.groupBy("country").agg(F.count(F.lit(1)).alias("plants"))
    emissions = (_years(_totals(emission_named), first_year, last_year)
                 .groupBy("country").agg(F.sum("co2emissions").alias("co2emissions")))
    return (plants.join(emissions, "country", "left")
            .select("country", "plants", "co2emissions",
                    ratio(F.col("co2emissions"), F.col("plants").cast("double")).alias("co2_per_plant")))


def region_share_of_world(region_emission_named: DataFrame) -> DataFrame:
    """Each region's power-sector emissions as a share of World's, per year."""
    world = (region_emission_named.where(F.col("region") == WORLD)
             .select("year", F.col("co2emissions").alias("world_co2")))
    rows = region_emission_named.where(F.col("region") != WORLD)
    return (rows.join(world, "year", "left")
            .select("region", "year", "co2emissions", "world_co2",
                    ratio(F.lit(100.0) * F.col("co2emissions"), F.col("world_co2")).alias("share_pct")))


def consumption_overtake(source_named: DataFrame, pick_year: int = 2000) -> DataFrame:
    """Yearly consumption ratio of the two largest consumers of ``pick_year``.

    a is the largest consumer in ``pick_year`` and b the second (ties by
    name); first_pass_year is the least year where b's consumption exceeds a's.
    """
    consumption = consumption_by_country_year(source_named)
    yearly = consumption.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("year", "consumption"))).alias("by_year"))
    leaders = top_n(yearly.where(F.map_contains_key("by_year", F.lit(pick_year))).withColumn("consumption", F.col("by_year")[pick_year]), "consumption", 2)
    pair = leaders.groupBy().agg(*(F.first(F.when(F.col("rank") == rank, F.struct("country", "by_year")), ignorenulls=True).alias(side) for side, rank in (("a", 1), ("b", 2))))
    rows = (pair.where(F.col("b").isNotNull())
            .select(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), "a", F.explode("b.by_year").alias("year", "cb"))
            .where(F.map_contains_key("a.by_year", F.col("year")))
            .select("year", "country_a", "country_b", ratio(F.col("cb"), F.col("a.by_year")[F.col("year")]).alias("ratio")))
    passed = F.min(F.when(F.col("ratio") > 1, F.col("year"))).over(Window.partitionBy("country_a", "country_b"))
    return rows.select("year", "country_a", "country_b", "ratio", passed.cast("int").alias("first_pass_year"))


def source_mix(source_named: DataFrame, first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Each source's share of a country's consumption, its rank and ratio to the leader."""
    rows = _years(_parts(source_named), first_year, last_year)
    sums = rows.groupBy("country", "source").agg(F.sum("consumptionElectricity").alias("consumption"))
    w = Window.partitionBy("country")
    return sums.select(
        "country", "source", "consumption",
        ratio(F.lit(100.0) * F.col("consumption"), F.sum("consumption").over(w)).alias("share_pct"),
        rank_desc(F.col("consumption"), ["country"]).alias("rank"),
        ratio(F.col("consumption"), F.max("consumption").over(w)).alias("ratio_to_leader"))


def consumption_vs_emissions(clean_co2: DataFrame, country_codes: DataFrame) -> DataFrame:
    """How yearly consumption (TWh) and CO2 (Mt) of each listed country and of the World move together.

    Years in which either total is 0 are gaps. Equal values share their mean
    rank. Correlations and slope are null with fewer than three years or where a
    measure is constant. A year is decoupled if consumption rose and emissions
    fell against the calendar year before.
    """
    codes = country_codes.select("country").union(country_codes.sparkSession.createDataFrame([(WORLD,)], "country string"))
    totals = clean_co2.where(F.col("source") == ALL_SOURCES).join(codes, "country", "left_semi")
    rows = keep_least(totals.select("country", "year", "rowIndex", "consumptionElectricity", "co2emissions"), ["country", "year"], ["rowIndex"])
    rows = rows.where("consumptionElectricity <> 0 AND co2emissions <> 0").select("country", "year", F.col("consumptionElectricity").alias("x"), F.col("co2emissions").alias("y"))
    own, before = Window.partitionBy("country"), Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    mean_rank = lambda c: F.rank().over(own.orderBy(c)) + (F.count("*").over(Window.partitionBy("country", c)) - 1) / 2
    rows = rows.withColumns({"rank_x": mean_rank("x"), "rank_y": mean_rank("y"), "old_x": F.max("x").over(before), "old_y": F.max("y").over(before)})
    enough = (F.count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = lambda a, b: F.when(enough, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))
    return rows.groupBy("country").agg(
        F.count("*").alias("years"), correlation("x", "y").alias("correlation"), correlation("rank_x", "rank_y").alias("rank_correlation"),
        F.when(enough, F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))).alias("slope"),
        F.count_if((F.col("x") > F.col("old_x")) & (F.col("y") < F.col("old_y"))).alias("decoupled_years"))


#: Fuels of plants that count as renewable capacity.
RENEWABLE_FUELS = ["biomass", "geothermal", "hydro", "solar", "wave and tidal", "wind"]


def renewable_capacity_vs_consumption(plants: DataFrame, source_named: DataFrame, year: int = 2020) -> DataFrame:
    """Renewable share of each country's installed capacity beside that of its energy consumption.

    ``plants`` has country, fuel and capacity_mw; unknown capacities add nothing.
    """
    renewable = F.when(F.col("fuel").isin(RENEWABLE_FUELS), F.col("capacity_mw"))
    capacity = plants.groupBy("country").agg(F.coalesce(F.sum("capacity_mw"), F.lit(0.0)).alias("capacity_mw"),
                                             F.coalesce(F.sum(renewable), F.lit(0.0)).alias("renewable_mw"))
    is_renewable = F.col("source") == "renewables"
    consumption = source_named.where(F.col("year") == year).groupBy("country").agg(ratio(
        F.lit(100.0) * F.sum(F.when(is_renewable, F.col("consumptionElectricity"))),
        F.sum(F.when(~is_renewable, F.col("consumptionElectricity")))).alias("consumption_share"))
    shares = capacity.join(consumption, "country", "left").withColumn("capacity_share", ratio(F.lit(100.0) * F.col("renewable_mw"), F.col("capacity_mw")))
    return shares.select("country", "capacity_mw", "renewable_mw", "capacity_share", "consumption_share",
                         (F.col("capacity_share") - F.col("consumption_share")).alias("gap"))


# ---------------------------------------------------------------- jobs

def _named_plants(wh: Warehouse) -> DataFrame:
    return wh.fact_plant.join(wh.dim_country.select("idCountry", "country"), "idCountry")


def _named_region_source(wh: Warehouse) -> DataFrame:
    return (wh.fact_source_region.join(F.broadcast(wh.dim_region), "idRegion")
            .join(F.broadcast(wh.dim_source), "idSource"))


def _named_region_emission(wh: Warehouse) -> DataFrame:
    return wh.fact_emission_region.join(F.broadcast(wh.dim_region), "idRegion")


def run_top_emitters(spark, data_dir: str) -> DataFrame:
    return top_emitters(Warehouse(spark, data_dir).emission_named())


def run_emissions_by_source(spark, data_dir: str) -> DataFrame:
    return emissions_by_source(Warehouse(spark, data_dir).emission_named())


def run_carbon_footprint_gap(spark, data_dir: str) -> DataFrame:
    return carbon_footprint_gap(Warehouse(spark, data_dir).population_named())


def run_kwh_per_capita(spark, data_dir: str) -> DataFrame:
    return kwh_per_capita(Warehouse(spark, data_dir).population_named())


def run_production_gap(spark, data_dir: str) -> DataFrame:
    return production_gap(Warehouse(spark, data_dir).population_named())


def run_co2_per_kwh(spark, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return co2_per_kwh(wh.emission_named(), wh.source_country_named())


def run_population_vs_co2_growth(spark, data_dir: str) -> DataFrame:
    return population_vs_co2_growth(Warehouse(spark, data_dir).population_named())


def run_renewables_migration(spark, data_dir: str) -> DataFrame:
    return renewables_migration(Warehouse(spark, data_dir).source_country_named())


def run_covid_variation(spark, data_dir: str) -> DataFrame:
    return covid_variation(Warehouse(spark, data_dir).source_country_named())


def run_emission_growth(spark, data_dir: str) -> DataFrame:
    return emission_growth(Warehouse(spark, data_dir).emission_named())


def run_co2_per_capita_rank(spark, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return co2_per_capita_rank(wh.population_named(), wh.emission_named())


def run_paris_before_after(spark, data_dir: str) -> DataFrame:
    return paris_before_after(_named_region_source(Warehouse(spark, data_dir)))


def run_plants_vs_emissions(spark, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return plants_vs_emissions(_named_plants(wh), wh.emission_named())


def run_region_share_of_world(spark, data_dir: str) -> DataFrame:
    return region_share_of_world(_named_region_emission(Warehouse(spark, data_dir)))


def run_consumption_overtake(spark, data_dir: str) -> DataFrame:
    return consumption_overtake(Warehouse(spark, data_dir).source_country_named())


def run_source_mix(spark, data_dir: str) -> DataFrame:
    return source_mix(Warehouse(spark, data_dir).source_country_named())


def run_consumption_vs_emissions(spark, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return consumption_vs_emissions(wh.clean_energy_co2, wh.country_codes)


def run_renewable_capacity_vs_consumption(spark, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    kept = kept_plants(wh.raw.plants_raw, wh.aliases, wh.dim_country, wh.dim_source)
    plants = (kept.join(repair_domain(wh.raw.plants_raw).select("gppd_idnr", "capacity_mw"), "gppd_idnr")
              .join(wh.dim_country.select("idCountry", "country"), "idCountry")
              .join(F.broadcast(wh.dim_source.selectExpr("idSource AS idPrimaryFuel", "source AS fuel")), "idPrimaryFuel"))
    return renewable_capacity_vs_consumption(plants, wh.source_country_named())


#: The dashboard's tables, each computed from one state of the star schema.
DASHBOARD = {
    "top_emitters": lambda wh: top_emitters(wh.emission_named()),
    "emissions_by_source": lambda wh: emissions_by_source(wh.emission_named()),
    "carbon_footprint_gap": lambda wh: carbon_footprint_gap(wh.population_named()),
    "kwh_per_capita": lambda wh: kwh_per_capita(wh.population_named()),
    "production_gap": lambda wh: production_gap(wh.population_named()),
    "co2_per_kwh": lambda wh: co2_per_kwh(wh.emission_named(), wh.source_country_named()),
    "population_vs_co2_growth": lambda wh: population_vs_co2_growth(wh.population_named()),
    "renewables_migration": lambda wh: renewables_migration(wh.source_country_named()),
    "co2_per_capita_rank": lambda wh: co2_per_capita_rank(wh.population_named(), wh.emission_named()),
    "paris_before_after": lambda wh: paris_before_after(_named_region_source(wh)),
    "covid_variation": lambda wh: covid_variation(wh.source_country_named()),
    "plants_vs_emissions": lambda wh: plants_vs_emissions(_named_plants(wh), wh.emission_named()),
    "region_share_of_world": lambda wh: region_share_of_world(_named_region_emission(wh)),
    "consumption_overtake": lambda wh: consumption_overtake(wh.source_country_named()),
    "source_mix": lambda wh: source_mix(wh.source_country_named()),
    "emission_growth": lambda wh: emission_growth(wh.emission_named()),
}


def run_dashboard_build(spark, data_dir: str) -> DataFrame:
    """Store every table of the dashboard; one row per table with its row count.

    The star schema is built and stored first, each fact once, and all tables
    read that version, also if another build replaces it meanwhile.
    """
    store, wh = TableStore.for_session(spark), Warehouse(spark, data_dir)
    store_warehouse(wh, store)
    with ThreadPoolExecutor(max_workers=8) as pool:
        stored = dict(zip(DASHBOARD, pool.map(lambda name: store.write_parquet(DASHBOARD[name](wh), f"dashboard_{name}"), DASHBOARD)))
    return reduce(DataFrame.unionByName, (
        df.groupBy().agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, df in stored.items()))
