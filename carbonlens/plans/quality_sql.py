"""Reference SQL (DuckDB dialect) for the landing and data-quality jobs.

Each ``*_SQL`` constant states what the matching Spark job returns, over the
raw tables registered as views under their names.
"""

from __future__ import annotations

from carbonlens.plans.quality import CONTINENTS, PART_SOURCES
from carbonlens.plans.warehouse import SOURCES
from carbonlens.plans.warehouse_sql import PLAIN_DECIMAL_RE, _with
from carbonlens.sources.schemas import PLANT_COLUMNS


def _in(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


LAKE_ENERGY_SQL = """
SELECT DISTINCT Country, Energy_type, Year,
       coalesce(Energy_consumption, 0) AS Energy_consumption, coalesce(Energy_production, 0) AS Energy_production,
       coalesce(GDP, 0) AS GDP, coalesce(Population, 0) AS Population,
       coalesce(Energy_intensity_per_capita, 0) AS Energy_intensity_per_capita,
       coalesce(Energy_intensity_by_GDP, 0) AS Energy_intensity_by_GDP, coalesce(CO2_emission, 0) AS CO2_emission
FROM energy_co2 WHERE Year >= 2018
"""

LAKE_SOURCE_SQL = """
SELECT country, year, coalesce(population, 0) AS population,
       coalesce(primary_energy_consumption, 0) AS primary_energy_consumption,
       coalesce(oil_consumption, 0) AS oil_consumption
FROM energy_wide
"""

LAKE_PLANTS_SQL = f"SELECT {', '.join(PLANT_COLUMNS)} FROM plants_raw"

WAREHOUSE_LOAD_SQL = f"""
SELECT count(*) AS join_count FROM ({LAKE_SOURCE_SQL}) s JOIN ({LAKE_ENERGY_SQL}) l ON s.country = l.Country
"""

UNMATCHED_NAMES_SQL = """
WITH alias_cr AS (SELECT alias, canonical FROM name_aliases WHERE domain IN ('country', 'region')),
n AS (
  SELECT 'energy_co2' AS table_name, Country AS name, count(*) AS rows FROM energy_co2 WHERE Country IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'energy_wide', country, count(*) FROM energy_wide WHERE country IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'co2_wide', country, count(*) FROM co2_wide WHERE country IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'plants_raw', country_long, count(*) FROM plants_raw WHERE country_long IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'energy_deltas', country, count(*) FROM energy_deltas WHERE country IS NOT NULL GROUP BY 2)
SELECT n.table_name, n.name, n.rows FROM n LEFT JOIN alias_cr a ON n.name = a.alias
WHERE coalesce(a.canonical, n.name) NOT IN (SELECT country FROM country_codes)
"""


def _repair(c: str) -> str:
    t = f"trim({c})"
    fixed = (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]*,[0-9]+|[+-]?[0-9]+,') "
             f"THEN replace({t}, ',', '.') ELSE {t} END")
    return f"CASE WHEN regexp_full_match({fixed}, '{PLAIN_DECIMAL_RE}') THEN CAST({fixed} AS DOUBLE) END"


REPAIR_DOMAIN_SQL = f"""
WITH p AS (SELECT DISTINCT ON (gppd_idnr) * FROM plants_raw),
r AS (
  SELECT gppd_idnr,
         {_repair('latitude')} AS lat, {_repair('longitude')} AS lon,
         {_repair('capacity_mw')} AS cap, {_repair('commissioning_year')} AS yr,
         TRY_CAST(latitude AS DOUBLE) AS raw_lat, TRY_CAST(longitude AS DOUBLE) AS raw_lon,
         TRY_CAST(capacity_mw AS DOUBLE) AS raw_cap, TRY_CAST(commissioning_year AS DOUBLE) AS raw_yr
  FROM p),
o AS (
  SELECT gppd_idnr, CASE WHEN lat BETWEEN -90 AND 90 THEN lat END AS latitude,
         CASE WHEN lon BETWEEN -180 AND 180 THEN lon END AS longitude,
         CASE WHEN cap >= 0 THEN cap END AS capacity_mw,
         CAST(trunc(yr) AS INTEGER) AS commissioning_year, raw_lat, raw_lon, raw_cap, raw_yr
  FROM r)
SELECT gppd_idnr, latitude, longitude, capacity_mw, commissioning_year,
       (latitude IS DISTINCT FROM raw_lat) OR (longitude IS DISTINCT FROM raw_lon)
       OR (capacity_mw IS DISTINCT FROM raw_cap) OR (CAST(commissioning_year AS DOUBLE) IS DISTINCT FROM raw_yr)
         AS repaired
FROM o
"""

IMPUTE_STRINGS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Sin datos' ELSE {c} END AS {c}" for c in PLANT_COLUMNS
) + " FROM plants_raw"

IMPUTE_STATISTIC_SQL = """
WITH r AS (SELECT DISTINCT country, year, electricity_demand, electricity_generation FROM energy_wide),
m AS (SELECT country, avg(electricity_demand) AS md, avg(electricity_generation) AS mg FROM r GROUP BY country)
SELECT r.country, r.year, coalesce(r.electricity_demand, m.md) AS electricity_demand,
       coalesce(r.electricity_generation, m.mg) AS electricity_generation,
       r.electricity_demand IS NULL AND m.md IS NOT NULL AS imputed_demand,
       r.electricity_generation IS NULL AND m.mg IS NOT NULL AS imputed_generation
FROM r LEFT JOIN m ON r.country IS NOT DISTINCT FROM m.country
"""

QUARANTINE_ROWS_SQL = f"""
WITH alias_c AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'country'),
p AS (SELECT DISTINCT ON (gppd_idnr) * FROM plants_raw),
q AS (
  SELECT p.gppd_idnr, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(latitude, '{PLAIN_DECIMAL_RE}')
                           AND regexp_full_match(longitude, '{PLAIN_DECIMAL_RE}')
                           AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90
                           AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180, false)
         THEN 'bad_coordinates' END,
    CASE WHEN p.name IS NULL THEN 'missing_name' END,
    CASE WHEN coalesce(a.canonical, p.country_long) NOT IN (SELECT country FROM country_codes)
         THEN 'unknown_country' END,
    CASE WHEN NOT coalesce(lower(p.primary_fuel) IN ({_in(SOURCES)}), false) THEN 'unknown_fuel' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM p LEFT JOIN alias_c a ON p.country_long = a.alias)
SELECT gppd_idnr, reasons FROM q WHERE len(reasons) > 0
"""

EXTRACT_DIMENSION_SQL = """
WITH alias_c AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'country'),
r AS (SELECT p.country, coalesce(a.canonical, p.country_long) AS country_long
      FROM plants_raw p LEFT JOIN alias_c a ON p.country_long = a.alias
      WHERE p.country IS NOT NULL AND p.country <> ''),
g AS (SELECT country, count(DISTINCT country_long) AS spellings, min(country_long) AS nm FROM r GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS id, country,
       CASE WHEN spellings = 1 THEN nm END AS country_long, CAST(spellings AS INTEGER) AS spellings,
       spellings = 1 AS consistent
FROM g
"""

DUPLICATE_KEYS_SQL = _with("""
, c AS (SELECT rowIndex, country, year, source,
               count(*) OVER (PARTITION BY country, year, source) AS key_rows,
               row_number() OVER (PARTITION BY country, year, source ORDER BY rowIndex) AS seq
        FROM clean_co2)
SELECT rowIndex, country, year, source, key_rows, CAST(seq AS INTEGER) AS seq FROM c WHERE key_rows > 1
""")

ORPHAN_KEYS_SQL = _with("""
, co2l AS (SELECT * FROM clean_co2 WHERE country IN (SELECT country FROM country_codes)),
cwl AS (SELECT * FROM (SELECT coalesce(a.canonical, c.country) AS country FROM co2_wide c
                       LEFT JOIN alias_c a ON c.country = a.alias)
        WHERE country IN (SELECT country FROM country_codes)),
pl AS (SELECT coalesce(a.canonical, p.country_long) AS country_long, lower(p.primary_fuel) AS primary_fuel
       FROM plants_raw p LEFT JOIN alias_c a ON p.country_long = a.alias)
SELECT 'energy_co2.country' AS check_name, country AS value, count(*) AS rows FROM co2l
  WHERE country IS NULL OR country NOT IN (SELECT country FROM dim_country) GROUP BY 2
UNION ALL SELECT 'energy_co2.source', source, count(*) FROM co2l
  WHERE source IS NULL OR source NOT IN (SELECT source FROM dim_source) GROUP BY 2
UNION ALL SELECT 'co2_wide.country', country, count(*) FROM cwl
  WHERE country IS NULL OR country NOT IN (SELECT country FROM dim_country) GROUP BY 2
UNION ALL SELECT 'plants_raw.country_long', country_long, count(*) FROM pl
  WHERE country_long IS NULL OR country_long NOT IN (SELECT country FROM dim_country) GROUP BY 2
UNION ALL SELECT 'plants_raw.primary_fuel', primary_fuel, count(*) FROM pl
  WHERE primary_fuel IS NULL OR primary_fuel NOT IN (SELECT source FROM dim_source) GROUP BY 2
""")

_LISTED_PER_CAPITA = """
WITH alias_c AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'country'),
v AS (SELECT DISTINCT coalesce(a.canonical, c.country) AS country, c.year, c.co2_per_capita
      FROM co2_wide c LEFT JOIN alias_c a ON c.country = a.alias
      WHERE c.co2_per_capita IS NOT NULL {year_filter}
        AND coalesce(a.canonical, c.country) IN (SELECT country FROM country_codes))
"""

FLAG_OUTLIERS_SQL = _LISTED_PER_CAPITA.format(year_filter="") + """
, q AS (SELECT year, quantile_cont(co2_per_capita, 0.25) AS q1, quantile_cont(co2_per_capita, 0.75) AS q3
        FROM v GROUP BY year)
SELECT v.country, v.year, v.co2_per_capita,
       CAST(CASE WHEN v.co2_per_capita < q1 - 1.5 * (q3 - q1) OR v.co2_per_capita > q3 + 1.5 * (q3 - q1)
                 THEN 0 ELSE 1 END AS INTEGER) AS Outlier
FROM v JOIN q USING (year)
"""

WORLD_RECONCILIATION_SQL = _with("""
, w AS (SELECT year, source, consumptionElectricity AS world_consumption FROM co2_first WHERE country = 'World'),
c AS (SELECT year, source, sum(consumptionElectricity) AS s FROM co2_first
      WHERE country IN (SELECT country FROM country_codes) GROUP BY 1, 2)
SELECT w.year, w.source, w.world_consumption, coalesce(c.s, 0) AS countries_consumption,
       w.world_consumption - coalesce(c.s, 0) AS difference,
       coalesce(c.s, 0) / NULLIF(w.world_consumption, 0) AS countries_share
FROM w LEFT JOIN c USING (year, source)
""")

SOURCE_TOTAL_CHECK_SQL = _with(f"""
, l AS (SELECT * FROM co2_first WHERE country IN (SELECT country FROM country_codes)),
g AS (SELECT country, year,
             max(CASE WHEN source = 'all_energy_types' THEN consumptionElectricity END) AS total,
             coalesce(sum(CASE WHEN source IN ({_in(PART_SOURCES)}) THEN consumptionElectricity END), 0) AS parts,
             count(CASE WHEN source = 'all_energy_types' THEN 1 END) AS has_total
      FROM l GROUP BY 1, 2)
SELECT country, year, total, parts, total - parts AS gap, (total - parts) / NULLIF(total, 0) AS gap_share
FROM g WHERE has_total > 0
""")

GEO_EXTRACTS_SQL = _with(f"""
, t AS (SELECT 'energy_co2' AS dataset, country, year FROM clean_co2
        UNION ALL SELECT 'energy_wide', country, year FROM clean_wide),
x AS (SELECT dataset, 'country' AS extract, country, year FROM t WHERE country IN (SELECT country FROM country_codes)
      UNION ALL SELECT dataset, 'non_country', country, year FROM t
        WHERE country NOT IN (SELECT country FROM country_codes)
      UNION ALL SELECT dataset, 'continent', country, year FROM t WHERE country IN ({_in(CONTINENTS)})
      UNION ALL SELECT dataset, 'world', country, year FROM t WHERE country = 'World'
      UNION ALL SELECT dataset, 'g20', country, year FROM t WHERE country = 'G20 (Ember)')
SELECT dataset, extract, country, count(*) AS rows, CAST(min(year) AS INTEGER) AS first_year,
       CAST(max(year) AS INTEGER) AS last_year
FROM x GROUP BY 1, 2, 3
""")

PLANT_CAPACITY_BY_FUEL_SQL = _with(f"""
, p AS (SELECT DISTINCT ON (gppd_idnr) * FROM plants_raw),
r AS (SELECT coalesce(a.canonical, p.country_long) AS country, lower(p.primary_fuel) AS fuel,
             {_repair('p.capacity_mw')} AS cap
      FROM p LEFT JOIN alias_c a ON p.country_long = a.alias),
k AS (SELECT * FROM r WHERE country IN (SELECT country FROM dim_country) AND fuel IN (SELECT source FROM dim_source)),
g AS (SELECT country, fuel, count(*) AS plants, sum(CASE WHEN cap >= 0 THEN cap END) AS capacity_mw
      FROM k GROUP BY 1, 2)
SELECT country, fuel, plants, capacity_mw,
       100 * capacity_mw / NULLIF(sum(capacity_mw) OVER (PARTITION BY country), 0) AS capacity_share_pct
FROM g
""")

REFERENCE_SQL: dict[str, str] = {
    "lake_energy": LAKE_ENERGY_SQL,
    "lake_source": LAKE_SOURCE_SQL,
    "lake_plants": LAKE_PLANTS_SQL,
    "warehouse_load": WAREHOUSE_LOAD_SQL,
    "unmatched_names": UNMATCHED_NAMES_SQL,
    "repair_domain": REPAIR_DOMAIN_SQL,
    "impute_strings": IMPUTE_STRINGS_SQL,
    "impute_statistic": IMPUTE_STATISTIC_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "extract_dimension": EXTRACT_DIMENSION_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "flag_outliers": FLAG_OUTLIERS_SQL,
    "world_reconciliation": WORLD_RECONCILIATION_SQL,
    "source_total_check": SOURCE_TOTAL_CHECK_SQL,
    "geo_extracts": GEO_EXTRACTS_SQL,
    "plant_capacity_by_fuel": PLANT_CAPACITY_BY_FUEL_SQL,
}
