"""Physical plans: one scan per unpivot, pruned scans, broadcast dimensions, no Python outside model fits."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from carbonlens.plans import feed, indicators, quality
from carbonlens.plans.warehouse import Warehouse, unpivot_sources


def plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.01")


def test_unpivot_scans_the_wide_table_once(spark, data):
    wide = spark.read.parquet(os.path.join(data, "energy_wide.parquet")).withColumnRenamed("country", "k")
    text = plan(unpivot_sources(wide, "k"))
    assert text.count("FileScan parquet") == 1
    assert "Generate inline" in text


def test_scans_are_pruned_and_year_filters_pushed(spark, data):
    text = plan(Warehouse(spark, data).clean_energy_co2)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "energy_co2" in line][0]
    assert "PushedFilters: [IsNotNull(Year), GreaterThanOrEqual(Year,1980)]" in scan
    wide = [line for line in plan(indicators.run_production_gap(spark, data)).splitlines()
            if "FileScan parquet" in line and "energy_wide" in line]
    assert all("gdp" not in line.split("ReadSchema")[1] for line in wide)


def test_fixed_dimensions_are_broadcast(spark, data):
    text = plan(Warehouse(spark, data).fact_source_region)
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [indicators.run_top_emitters, indicators.run_source_mix, quality.run_orphan_keys,
                                 feed.run_late_rows_report, feed.run_outlier_flags_approx])
def test_no_python_outside_model_fits(spark, data, job):
    text = plan(job(spark, data))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
