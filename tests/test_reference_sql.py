"""Every query that SQL can state is compared row for row with DuckDB.

Runs on the odd tables (nulls, repeated rows, repeated keys) and on sf0.01.
"""

from __future__ import annotations

import os

import pytest

from carbonlens.plans import feed, feed_sql, indicators, lake, quality, quality_sql, warehouse_jobs, warehouse_sql

from .compare import assert_same_rows
from .conftest import duck

JOBS = {
    "clean_energy_co2": warehouse_jobs.run_clean_energy_co2,
    "clean_energy_wide": warehouse_jobs.run_clean_energy_wide,
    "dim_country": warehouse_jobs.run_dim_country,
    "fact_emission": warehouse_jobs.run_fact_emission,
    "fact_plant": warehouse_jobs.run_fact_plant,
    "fact_population": warehouse_jobs.run_fact_population,
    "fact_source_country": warehouse_jobs.run_fact_source_country,
    "fact_emission_region": warehouse_jobs.run_fact_emission_region,
    "fact_source_region": warehouse_jobs.run_fact_source_region,
    "warehouse_build": warehouse_jobs.run_warehouse_build,
    "top_emitters": indicators.run_top_emitters,
    "emissions_by_source": indicators.run_emissions_by_source,
    "carbon_footprint_gap": indicators.run_carbon_footprint_gap,
    "kwh_per_capita": indicators.run_kwh_per_capita,
    "production_gap": indicators.run_production_gap,
    "co2_per_kwh": indicators.run_co2_per_kwh,
    "population_vs_co2_growth": indicators.run_population_vs_co2_growth,
    "renewables_migration": indicators.run_renewables_migration,
    "covid_variation": indicators.run_covid_variation,
    "emission_growth": indicators.run_emission_growth,
    "co2_per_capita_rank": indicators.run_co2_per_capita_rank,
    "paris_before_after": indicators.run_paris_before_after,
    "plants_vs_emissions": indicators.run_plants_vs_emissions,
    "region_share_of_world": indicators.run_region_share_of_world,
    "consumption_overtake": indicators.run_consumption_overtake,
    "source_mix": indicators.run_source_mix,
    "lake_energy": lake.run_lake_energy,
    "lake_source": lake.run_lake_source,
    "lake_plants": lake.run_lake_plants,
    "warehouse_load": lake.run_warehouse_load,
    "unmatched_names": quality.run_unmatched_names,
    "repair_domain": quality.run_repair_domain,
    "impute_strings": quality.run_impute_strings,
    "impute_statistic": quality.run_impute_statistic,
    "quarantine_rows": quality.run_quarantine_rows,
    "extract_dimension": quality.run_extract_dimension,
    "duplicate_keys": quality.run_duplicate_keys,
    "orphan_keys": quality.run_orphan_keys,
    "flag_outliers": quality.run_flag_outliers,
    "world_reconciliation": quality.run_world_reconciliation,
    "source_total_check": quality.run_source_total_check,
    "geo_extracts": quality.run_geo_extracts,
    "full_load": feed.run_full_load,
    "fact_upsert": feed.run_fact_upsert,
    "audit_changes": feed.run_audit_changes,
    "load_log": feed.run_load_log,
    "late_rows_report": feed.run_late_rows_report,
    "feed_quarantine": feed.run_feed_quarantine,
    "feed_replays": feed.run_feed_replays,
    "plant_capacity_by_fuel": quality.run_plant_capacity_by_fuel,
    "feed_vs_warehouse": quality.run_feed_vs_warehouse,
}

SQL = {**warehouse_sql.REFERENCE_SQL, **quality_sql.REFERENCE_SQL, **feed_sql.REFERENCE_SQL}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, root, folder, name):
    data_dir = os.path.join(root, folder)
    result = JOBS[name](spark, data_dir)
    expected = duck(data_dir).sql(SQL[name])
    assert_same_rows(result.collect(), expected.fetchall(), result.columns, expected.columns)
