"""Reference SQL (DuckDB dialect) for the warehouse tables and indicators.

Each ``*_SQL`` constant states, over the raw tables registered as views under
their names, what the matching Spark job returns. The test suite runs both
and compares them row for row. The SQL favours plainness over speed:
windows with ``row_number`` where the Spark jobs use aggregates.
"""

from __future__ import annotations

from carbonlens.plans.warehouse import REGIONS, SOURCES
from carbonlens.sources.schemas import CLEAN_WIDE_COLUMNS, WIDE_SOURCES

PLAIN_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _r3(expr: str) -> str:
    return f"round_even(({expr}) * 1000, 0) / 1000"


def _values(items: list[str], id_name: str, name: str) -> str:
    rows = ", ".join(f"({i}, '{v}')" for i, v in enumerate(items))
    return f"SELECT CAST(col0 AS INTEGER) AS {id_name}, col1 AS {name} FROM (VALUES {rows})"


_WIDE_DOUBLES = CLEAN_WIDE_COLUMNS[3:]

BASE_CTES = f"""
alias_cr AS (SELECT alias, canonical FROM name_aliases WHERE domain IN ('country', 'region')),
alias_c AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'country'),
alias_s AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'source'),
clean_co2 AS (
  SELECT e._c0 AS rowIndex, coalesce(ac.canonical, e.Country) AS country,
         coalesce(s.canonical, e.Energy_type) AS source, e.Year AS year,
         {_r3('coalesce(Energy_consumption, 0) * 293.07')} AS consumptionElectricity,
         {_r3('coalesce(Energy_production, 0) * 293.07')} AS productionElectricity,
         {_r3('coalesce(GDP, 0)')} AS gdp,
         {_r3('coalesce(Population, 0)')} AS population,
         {_r3('coalesce(Energy_intensity_per_capita, 0)')} AS intensityPerCapita,
         {_r3('coalesce(Energy_intensity_by_GDP, 0)')} AS intensityByGDP,
         {_r3('coalesce(CO2_emission, 0)')} AS co2emissions
  FROM energy_co2 e
  LEFT JOIN alias_cr ac ON e.Country = ac.alias
  LEFT JOIN alias_s s ON e.Energy_type = s.alias
  WHERE e.Year >= 1980),
wide_d AS (SELECT DISTINCT {', '.join(CLEAN_WIDE_COLUMNS)} FROM energy_wide),
clean_wide AS (
  SELECT coalesce(a.canonical, replace(w.country, ',', ' ')) AS country, w.year,
         CAST(trunc(coalesce(w.population, 0)) AS BIGINT) AS population,
         {', '.join(f'coalesce(w.{c}, 0) AS {c}' for c in _WIDE_DOUBLES)}
  FROM wide_d w LEFT JOIN alias_cr a ON replace(w.country, ',', ' ') = a.alias
  WHERE w.year >= 1980),
dim_source AS ({_values(SOURCES, 'idSource', 'source')}),
dim_region AS ({_values(REGIONS, 'idRegion', 'region')}),
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS idCountry, iso_code, country
  FROM (SELECT coalesce(a.canonical, w.country) AS country, min(w.iso_code) AS iso_code
        FROM energy_wide w LEFT JOIN alias_c a ON w.country = a.alias
        WHERE coalesce(a.canonical, w.country) IN (SELECT country FROM country_codes)
        GROUP BY 1)),
co2_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, year, source ORDER BY rowIndex) AS rn
                 FROM clean_co2) WHERE rn = 1),
fact_emission AS (
  SELECT dc.idCountry, f.year, ds.idSource, f.co2emissions
  FROM co2_first f
  JOIN dim_country dc ON f.country = dc.country
  JOIN dim_source ds ON f.source = ds.source
  WHERE f.country IN (SELECT country FROM country_codes)),
plants_parsed AS (
  SELECT dc.idCountry, ds.idSource AS idPrimaryFuel, p.name AS namePlant, p.gppd_idnr,
         CASE WHEN regexp_full_match(p.latitude, '{PLAIN_DECIMAL_RE}') THEN CAST(p.latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(p.longitude, '{PLAIN_DECIMAL_RE}') THEN CAST(p.longitude AS DOUBLE) END AS longitude
  FROM plants_raw p
  LEFT JOIN alias_c a ON p.country_long = a.alias
  JOIN dim_country dc ON coalesce(a.canonical, p.country_long) = dc.country
  JOIN dim_source ds ON lower(p.primary_fuel) = ds.source
  WHERE p.name IS NOT NULL),
fact_plant AS (
  SELECT idCountry, idPrimaryFuel, namePlant, latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY idCountry, namePlant ORDER BY gppd_idnr) AS rn
        FROM plants_parsed) WHERE rn = 1),
wide_pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, year
                   ORDER BY electricity_generation DESC, electricity_demand DESC, population DESC) AS rn
                 FROM clean_wide) WHERE rn = 1),
pc_country AS (
  SELECT coalesce(a.canonical, c.country) AS country, c.year, max(c.co2_per_capita) AS co2PerCapita
  FROM co2_wide c LEFT JOIN alias_c a ON c.country = a.alias GROUP BY 1, 2),
pc_region AS (
  SELECT coalesce(a.canonical, c.country) AS country, c.year, max(c.co2_per_capita) AS co2PerCapita
  FROM co2_wide c LEFT JOIN alias_cr a ON c.country = a.alias WHERE c.year >= 1980 GROUP BY 1, 2),
fact_population AS (
  SELECT dc.idCountry, w.year, w.electricity_demand AS electricityDemand,
         w.electricity_generation AS electricityGeneration, w.population,
         coalesce(pc.co2PerCapita, 0) AS co2PerCapita
  FROM wide_pick w JOIN dim_country dc ON w.country = dc.country
  LEFT JOIN pc_country pc ON pc.country = w.country AND pc.year = w.year),
wide_long AS (
  {' UNION ALL '.join(
      f"SELECT country, year, '{s}' AS source, {c} AS consumptionElectricity, {p} AS productionElectricity, "
      f"{e or '0.0'} AS energyPerCapita, {ep} AS elecPerCapita FROM wide_pick"
      for s, (c, p, e, ep) in WIDE_SOURCES)}),
co2_fallback AS (
  SELECT country, year, source, consumptionElectricity AS fc, productionElectricity AS fp
  FROM co2_first WHERE source <> 'all_energy_types'),
fact_source_country AS (
  SELECT dc.idCountry, l.year, ds.idSource,
         CASE WHEN l.consumptionElectricity = 0 AND l.productionElectricity = 0
              THEN coalesce(fb.fc, l.consumptionElectricity) ELSE l.consumptionElectricity END AS consumptionElectricity,
         CASE WHEN l.consumptionElectricity = 0 AND l.productionElectricity = 0
              THEN coalesce(fb.fp, l.productionElectricity) ELSE l.productionElectricity END AS productionElectricity,
         l.energyPerCapita, l.elecPerCapita
  FROM wide_long l
  JOIN dim_country dc ON l.country = dc.country
  JOIN dim_source ds ON l.source = ds.source
  LEFT JOIN co2_fallback fb ON fb.country = l.country AND fb.year = l.year AND fb.source = l.source),
fact_emission_region AS (
  SELECT dr.idRegion, w.year, w.population, w.greenhouse_gas_emissions AS co2emissions,
         coalesce(pc.co2PerCapita, 0) AS co2PerCapita
  FROM wide_pick w JOIN dim_region dr ON w.country = dr.region
  LEFT JOIN pc_region pc ON pc.country = w.country AND pc.year = w.year),
fact_source_region AS (
  SELECT dr.idRegion, l.year, ds.idSource, l.consumptionElectricity, l.productionElectricity,
         l.energyPerCapita, l.elecPerCapita
  FROM wide_long l JOIN dim_region dr ON l.country = dr.region JOIN dim_source ds ON l.source = ds.source),
emission_named AS (
  SELECT dc.country, f.year, ds.source, f.co2emissions
  FROM fact_emission f JOIN dim_country dc USING (idCountry) JOIN dim_source ds USING (idSource)),
source_named AS (
  SELECT dc.country, f.year, ds.source, f.consumptionElectricity, f.productionElectricity
  FROM fact_source_country f JOIN dim_country dc USING (idCountry) JOIN dim_source ds USING (idSource)),
population_named AS (
  SELECT dc.country, f.* EXCLUDE (idCountry) FROM fact_population f JOIN dim_country dc USING (idCountry)),
totals AS (SELECT * FROM emission_named WHERE source = 'all_energy_types'),
parts_cy AS (
  SELECT country, year, sum(consumptionElectricity) AS consumption, sum(productionElectricity) AS production
  FROM source_named WHERE source NOT IN ('all_energy_types', 'renewables') GROUP BY 1, 2)
"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{body.strip()}\n"


CLEAN_ENERGY_CO2_SQL = _with("SELECT * FROM clean_co2")
CLEAN_ENERGY_WIDE_SQL = _with("SELECT * FROM clean_wide")
DIM_COUNTRY_SQL = _with("SELECT * FROM dim_country ORDER BY country")
FACT_EMISSION_SQL = _with("SELECT * FROM fact_emission")
FACT_PLANT_SQL = _with("SELECT * FROM fact_plant")
FACT_POPULATION_SQL = _with("SELECT * FROM fact_population")
FACT_SOURCE_COUNTRY_SQL = _with("SELECT * FROM fact_source_country")
FACT_EMISSION_REGION_SQL = _with("SELECT * FROM fact_emission_region")
FACT_SOURCE_REGION_SQL = _with("SELECT * FROM fact_source_region")

WAREHOUSE_BUILD_SQL = _with("""
SELECT 'dim_country' AS table_name, count(*) AS rows FROM dim_country
UNION ALL SELECT 'dim_source', count(*) FROM dim_source
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'fact_emission', count(*) FROM fact_emission
UNION ALL SELECT 'fact_plant', count(*) FROM fact_plant
UNION ALL SELECT 'fact_population', count(*) FROM fact_population
UNION ALL SELECT 'fact_source_country', count(*) FROM fact_source_country
UNION ALL SELECT 'fact_emission_region', count(*) FROM fact_emission_region
UNION ALL SELECT 'fact_source_region', count(*) FROM fact_source_region
""")

TOP_EMITTERS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY co2emissions DESC, country) AS INTEGER) AS rank, country, co2emissions
FROM (SELECT country, sum(co2emissions) AS co2emissions FROM totals
      WHERE year BETWEEN 2000 AND 2020 GROUP BY country)
ORDER BY co2emissions DESC, country LIMIT 5
""")

EMISSIONS_BY_SOURCE_SQL = _with("""
, per_country AS (
  SELECT country, source, sum(co2emissions) AS co2emissions FROM emission_named
  WHERE year BETWEEN 2000 AND 2020 AND source NOT IN ('all_energy_types', 'renewables') GROUP BY 1, 2),
both_scopes AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS country, source, sum(co2emissions) AS co2emissions
  FROM per_country GROUP BY source
  UNION ALL SELECT 'country', country, source, co2emissions FROM per_country)
SELECT scope, country, source, co2emissions,
       CAST(rank() OVER (PARTITION BY scope, country ORDER BY co2emissions DESC) AS INTEGER) AS rank
FROM both_scopes
""")

CARBON_FOOTPRINT_GAP_SQL = _with("""
, pos AS (SELECT * FROM population_named WHERE population > 0),
m AS (SELECT year, sum(co2PerCapita * population) / sum(population) AS weighted_mean FROM pos GROUP BY year)
SELECT country, year, co2PerCapita, weighted_mean, co2PerCapita - weighted_mean AS gap FROM pos JOIN m USING (year)
""")

KWH_PER_CAPITA_SQL = _with("""
, k AS (SELECT country, year, electricityDemand * 1e9 / NULLIF(CAST(population AS DOUBLE), 0) AS kwh_per_capita
        FROM population_named)
SELECT country, year, kwh_per_capita,
       CASE WHEN kwh_per_capita IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY year ORDER BY kwh_per_capita DESC NULLS LAST) AS INTEGER) END AS rank
FROM k
""")

PRODUCTION_GAP_SQL = _with("""
SELECT country, year, electricityGeneration AS generation, electricityDemand AS demand,
       electricityGeneration - electricityDemand AS gap FROM population_named
""")

CO2_PER_KWH_SQL = _with("""
SELECT t.country, t.year, t.co2emissions, p.production, 1000 * t.co2emissions / NULLIF(p.production, 0) AS g_per_kwh
FROM totals t JOIN parts_cy p USING (country, year)
""")

POPULATION_VS_CO2_GROWTH_SQL = _with("""
SELECT c.country, c.year,
       100 * (c.population - p.population) / NULLIF(CAST(p.population AS DOUBLE), 0) AS population_growth_pct,
       100 * (c.co2PerCapita - p.co2PerCapita) / NULLIF(p.co2PerCapita, 0) AS co2_per_capita_growth_pct
FROM population_named c LEFT JOIN population_named p ON p.country = c.country AND p.year = c.year - 1
""")

RENEWABLES_MIGRATION_SQL = _with("""
, s AS (
  SELECT country, year,
         100 * sum(CASE WHEN source = 'renewables' THEN consumptionElectricity END)
             / NULLIF(sum(CASE WHEN source NOT IN ('all_energy_types', 'renewables') THEN consumptionElectricity END), 0)
           AS share
  FROM source_named WHERE year IN (2000, 2020) GROUP BY 1, 2),
w AS (SELECT country, max(CASE WHEN year = 2000 THEN share END) AS share_y0,
             max(CASE WHEN year = 2020 THEN share END) AS share_y1 FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY share_y1 - share_y0 DESC, country) AS INTEGER) AS rank,
       country, share_y0, share_y1, share_y1 - share_y0 AS change
FROM w WHERE share_y0 IS NOT NULL AND share_y1 IS NOT NULL
ORDER BY change DESC, country LIMIT 10
""")

COVID_VARIATION_SQL = _with("""
, w AS (SELECT country, source,
               max(CASE WHEN year = 2019 THEN consumptionElectricity END) AS consumption_y0,
               max(CASE WHEN year = 2020 THEN consumptionElectricity END) AS consumption_y1
        FROM source_named WHERE year IN (2019, 2020) GROUP BY 1, 2)
SELECT country, source, consumption_y0, consumption_y1, consumption_y1 - consumption_y0 AS change,
       100 * (consumption_y1 - consumption_y0) / NULLIF(consumption_y0, 0) AS change_pct
FROM w
""")

EMISSION_GROWTH_SQL = _with("""
, g AS (
  SELECT country, max(CASE WHEN year = 1990 THEN co2emissions END) AS base_emissions,
         CAST(max(year) AS INTEGER) AS latest_year, arg_max(co2emissions, year) AS latest_emissions
  FROM totals GROUP BY country),
h AS (SELECT *, 100 * (latest_emissions - base_emissions) / NULLIF(base_emissions, 0) AS growth_pct FROM g)
SELECT country, base_emissions, latest_year, latest_emissions, growth_pct,
       CASE WHEN growth_pct IS NOT NULL THEN
         CAST(rank() OVER (ORDER BY growth_pct DESC NULLS LAST) AS INTEGER) END AS rank
FROM h
""")

CO2_PER_CAPITA_RANK_SQL = _with("""
, b AS (SELECT p.country, p.co2PerCapita, t.co2emissions
        FROM population_named p JOIN totals t ON t.country = p.country AND t.year = p.year WHERE p.year = 2018),
r AS (SELECT *, CAST(rank() OVER (ORDER BY co2PerCapita DESC) AS INTEGER) AS per_capita_rank,
             CAST(rank() OVER (ORDER BY co2emissions DESC) AS INTEGER) AS absolute_rank FROM b)
SELECT *, absolute_rank - per_capita_rank AS rank_gap FROM r
""")

PARIS_BEFORE_AFTER_SQL = _with("""
, r AS (SELECT dr.region, ds.source, f.year, f.consumptionElectricity
        FROM fact_source_region f JOIN dim_region dr USING (idRegion) JOIN dim_source ds USING (idSource)
        WHERE dr.region NOT IN ('World', 'G20 (Ember)'))
SELECT region, source, avg(CASE WHEN year < 2016 THEN consumptionElectricity END) AS mean_before,
       avg(CASE WHEN year >= 2016 THEN consumptionElectricity END) AS mean_after,
       avg(CASE WHEN year >= 2016 THEN consumptionElectricity END)
         - avg(CASE WHEN year < 2016 THEN consumptionElectricity END) AS change
FROM r GROUP BY 1, 2
""")

PLANTS_VS_EMISSIONS_SQL = _with("""
, p AS (SELECT dc.country, count(*) AS plants FROM fact_plant JOIN dim_country dc USING (idCountry) GROUP BY 1),
e AS (SELECT country, sum(co2emissions) AS co2emissions FROM totals WHERE year BETWEEN 2000 AND 2020 GROUP BY 1)
SELECT p.country, p.plants, e.co2emissions, e.co2emissions / p.plants AS co2_per_plant
FROM p LEFT JOIN e USING (country)
""")

REGION_SHARE_OF_WORLD_SQL = _with("""
, r AS (SELECT dr.region, f.year, f.co2emissions FROM fact_emission_region f JOIN dim_region dr USING (idRegion)),
w AS (SELECT year, co2emissions AS world_co2 FROM r WHERE region = 'World')
SELECT r.region, r.year, r.co2emissions, w.world_co2, 100 * r.co2emissions / NULLIF(w.world_co2, 0) AS share_pct
FROM r LEFT JOIN w USING (year) WHERE r.region <> 'World'
""")

CONSUMPTION_OVERTAKE_SQL = _with("""
, ranked AS (SELECT country, row_number() OVER (ORDER BY consumption DESC, country) AS rk
             FROM parts_cy WHERE year = 2000),
a AS (SELECT country FROM ranked WHERE rk = 1),
b AS (SELECT country FROM ranked WHERE rk = 2),
rows AS (
  SELECT ca.year, a.country AS country_a, b.country AS country_b, cb.consumption / NULLIF(ca.consumption, 0) AS ratio
  FROM a, b, parts_cy ca, parts_cy cb
  WHERE ca.country = a.country AND cb.country = b.country AND ca.year = cb.year)
SELECT year, country_a, country_b, ratio,
       CAST((SELECT min(year) FROM rows WHERE ratio > 1) AS INTEGER) AS first_pass_year
FROM rows
""")

SOURCE_MIX_SQL = _with("""
, s AS (SELECT country, source, sum(consumptionElectricity) AS consumption FROM source_named
        WHERE year BETWEEN 2000 AND 2020 AND source NOT IN ('all_energy_types', 'renewables') GROUP BY 1, 2)
SELECT country, source, consumption,
       100 * consumption / NULLIF(sum(consumption) OVER (PARTITION BY country), 0) AS share_pct,
       CAST(rank() OVER (PARTITION BY country ORDER BY consumption DESC) AS INTEGER) AS rank,
       consumption / NULLIF(max(consumption) OVER (PARTITION BY country), 0) AS ratio_to_leader
FROM s
""")

REFERENCE_SQL: dict[str, str] = {
    "clean_energy_co2": CLEAN_ENERGY_CO2_SQL,
    "clean_energy_wide": CLEAN_ENERGY_WIDE_SQL,
    "dim_country": DIM_COUNTRY_SQL,
    "fact_emission": FACT_EMISSION_SQL,
    "fact_plant": FACT_PLANT_SQL,
    "fact_population": FACT_POPULATION_SQL,
    "fact_source_country": FACT_SOURCE_COUNTRY_SQL,
    "fact_emission_region": FACT_EMISSION_REGION_SQL,
    "fact_source_region": FACT_SOURCE_REGION_SQL,
    "warehouse_build": WAREHOUSE_BUILD_SQL,
    "top_emitters": TOP_EMITTERS_SQL,
    "emissions_by_source": EMISSIONS_BY_SOURCE_SQL,
    "carbon_footprint_gap": CARBON_FOOTPRINT_GAP_SQL,
    "kwh_per_capita": KWH_PER_CAPITA_SQL,
    "production_gap": PRODUCTION_GAP_SQL,
    "co2_per_kwh": CO2_PER_KWH_SQL,
    "population_vs_co2_growth": POPULATION_VS_CO2_GROWTH_SQL,
    "renewables_migration": RENEWABLES_MIGRATION_SQL,
    "covid_variation": COVID_VARIATION_SQL,
    "emission_growth": EMISSION_GROWTH_SQL,
    "co2_per_capita_rank": CO2_PER_CAPITA_RANK_SQL,
    "paris_before_after": PARIS_BEFORE_AFTER_SQL,
    "plants_vs_emissions": PLANTS_VS_EMISSIONS_SQL,
    "region_share_of_world": REGION_SHARE_OF_WORLD_SQL,
    "consumption_overtake": CONSUMPTION_OVERTAKE_SQL,
    "source_mix": SOURCE_MIX_SQL,
}
