"""Reference SQL (DuckDB dialect) for the delta-feed jobs.

Each ``*_SQL`` constant states what the matching Spark job returns, over the
raw tables registered as views under their names.
"""

from __future__ import annotations

from carbonlens.plans.warehouse import SOURCES
from carbonlens.plans.warehouse_sql import BASE_CTES


def _in(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


FEED_CTES = f"""
alias_c AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'country'),
alias_s AS (SELECT alias, canonical FROM name_aliases WHERE domain = 'source'),
named AS (
  SELECT d.*, coalesce(ac.canonical, d.country) AS c_country, coalesce(s.canonical, d.source) AS c_source,
         coalesce(ac.canonical, d.country) IN (SELECT country FROM country_codes)
           OR coalesce(ac.canonical, d.country) = 'World' AS known_country,
         coalesce(s.canonical, d.source) IN ({_in(SOURCES)}) AS known_source
  FROM energy_deltas d
  LEFT JOIN alias_c ac ON d.country = ac.alias
  LEFT JOIN alias_s s ON d.source = s.alias),
valid AS (
  SELECT record_id, file_name, loaded_at, changed_at, changed_by, c_country AS country, year,
         c_source AS source, consumption, production, co2emissions
  FROM named WHERE country IS NOT NULL AND known_country AND source IS NOT NULL AND known_source
                   AND year IS NOT NULL)
"""


def _with(body: str) -> str:
    return f"WITH {FEED_CTES.strip()}\n{body.strip()}\n"


FULL_LOAD_SQL = _with("""
SELECT country, year, source, consumption, production, co2emissions, changed_at, record_id
FROM (SELECT *, row_number() OVER (PARTITION BY country, year, source
                                   ORDER BY changed_at DESC NULLS LAST, loaded_at DESC, record_id DESC) AS rn
      FROM valid) WHERE rn = 1
""")

FACT_UPSERT_SQL = FULL_LOAD_SQL

AUDIT_CHANGES_SQL = _with("""
, applied AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, file_name) AS rn
                 FROM valid) WHERE rn = 1),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, source ORDER BY loaded_at, record_id) AS pos
  FROM applied),
held AS (
  SELECT a.record_id AS line, b.*,
         row_number() OVER (PARTITION BY a.record_id
                            ORDER BY b.changed_at DESC NULLS LAST, b.loaded_at DESC, b.record_id DESC) AS rk
  FROM ordered a JOIN ordered b
    ON a.country = b.country AND a.year = b.year AND a.source = b.source AND b.pos < a.pos),
prev AS (SELECT * FROM held WHERE rk = 1)
SELECT o.record_id, o.country, o.year, o.source,
       CASE WHEN p.line IS NULL THEN 'insert' ELSE 'update' END AS action,
       p.consumption AS old_consumption, p.production AS old_production, p.co2emissions AS old_co2emissions,
       o.consumption AS new_consumption, o.production AS new_production, o.co2emissions AS new_co2emissions,
       o.changed_by, o.changed_at
FROM ordered o LEFT JOIN prev p ON p.line = o.record_id
WHERE p.line IS NULL
   OR ((o.changed_at IS NOT NULL AND (p.changed_at IS NULL OR o.changed_at > p.changed_at
        OR (o.changed_at = p.changed_at AND (o.loaded_at > p.loaded_at
            OR (o.loaded_at = p.loaded_at AND o.record_id > p.record_id)))))
       OR (o.changed_at IS NULL AND p.changed_at IS NULL AND (o.loaded_at > p.loaded_at
            OR (o.loaded_at = p.loaded_at AND o.record_id > p.record_id))))
      AND (o.consumption IS DISTINCT FROM p.consumption OR o.production IS DISTINCT FROM p.production
           OR o.co2emissions IS DISTINCT FROM p.co2emissions)
""")

LOAD_LOG_SQL = _with("""
, r AS (SELECT file_name, count(*) AS rows_read FROM energy_deltas GROUP BY 1),
v AS (SELECT file_name, count(*) AS rows_valid FROM valid GROUP BY 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, year, source
                                                     ORDER BY loaded_at, record_id) AS rn FROM valid) WHERE rn = 1),
i AS (SELECT file_name, count(*) AS rows_inserted FROM first GROUP BY 1),
f AS (SELECT r.file_name, r.rows_read, coalesce(v.rows_valid, 0) AS rows_valid,
             coalesce(i.rows_inserted, 0) AS rows_inserted
      FROM r LEFT JOIN v USING (file_name) LEFT JOIN i USING (file_name))
SELECT file_name, rows_read, rows_valid, rows_inserted,
       CAST(sum(rows_inserted) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS table_rows
FROM f
""")

LATE_ROWS_REPORT_SQL = _with("""
, per_file AS (SELECT file_name, max(changed_at) AS m FROM valid GROUP BY 1),
marks AS (SELECT file_name, max(m) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS watermark FROM per_file),
lines AS (SELECT DISTINCT ON (file_name, record_id) * FROM valid)
SELECT l.record_id, l.file_name, l.country, l.year, l.source, l.changed_at, m.watermark,
       (epoch_us(m.watermark) - epoch_us(l.changed_at)) / 3.6e9 AS lag_hours
FROM lines l JOIN marks m USING (file_name)
WHERE m.watermark IS NOT NULL AND l.changed_at IS NOT NULL AND l.changed_at <= m.watermark
""")

FEED_QUARANTINE_SQL = _with("""
, lines AS (SELECT DISTINCT ON (file_name, record_id) * FROM named),
r AS (
  SELECT record_id, file_name, list_filter([
    CASE WHEN changed_at IS NULL THEN 'missing_changed_at' END,
    CASE WHEN country IS NULL THEN 'missing_country' END,
    CASE WHEN source IS NULL THEN 'missing_source' END,
    CASE WHEN year IS NULL THEN 'missing_year' END,
    CASE WHEN coalesce(consumption < 0 OR production < 0, false) THEN 'negative_value' END,
    CASE WHEN country IS NOT NULL AND NOT known_country THEN 'unknown_country' END,
    CASE WHEN source IS NOT NULL AND NOT known_source THEN 'unknown_source' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM lines)
SELECT * FROM r WHERE len(reasons) > 0
""")

FEED_REPLAYS_SQL = """
WITH g AS (
  SELECT record_id, count(DISTINCT file_name) AS files, min(file_name) AS first_file, max(file_name) AS last_file,
         count(DISTINCT (country, year, source, consumption, production, co2emissions, changed_at, changed_by))
           AS versions
  FROM energy_deltas GROUP BY record_id)
SELECT record_id, CAST(files AS INTEGER) AS files, first_file, last_file, versions = 1 AS identical
FROM g WHERE files > 1
"""

FEED_VS_WAREHOUSE_SQL = f"""
WITH {BASE_CTES.strip()},
{FEED_CTES.strip().split(chr(10), 2)[2]},
cur AS ({FULL_LOAD_SQL[FULL_LOAD_SQL.index("SELECT country, year, source, consumption"):].strip()})
SELECT c.country, c.year, c.source, c.co2emissions AS feed_co2, e.co2emissions AS warehouse_co2,
       c.co2emissions - e.co2emissions AS difference,
       coalesce(abs(c.co2emissions - e.co2emissions) > 1e-6 * greatest(1.0, abs(e.co2emissions)), true) AS differs
FROM cur c JOIN emission_named e ON c.country = e.country AND c.year = e.year AND c.source = e.source
"""

REFERENCE_SQL: dict[str, str] = {
    "full_load": FULL_LOAD_SQL,
    "fact_upsert": FACT_UPSERT_SQL,
    "audit_changes": AUDIT_CHANGES_SQL,
    "load_log": LOAD_LOG_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "feed_replays": FEED_REPLAYS_SQL,
    "feed_vs_warehouse": FEED_VS_WAREHOUSE_SQL,
}
