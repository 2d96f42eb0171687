"""Where the forecasts' errors come from, their skill by tier and the outlook, against the stored series."""

from __future__ import annotations

import os
import statistics

import pytest

from carbonlens.plans import forecast, forecast_review, indicators


def test_errors_equal_the_backtest_and_name_the_weak_part(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    recipe = forecast_review.split_recipe(spark, data_dir)
    found = {r["country"]: r for r in forecast_review.forecast_error_sources(recipe).collect()}
    backtest = {r["country"]: r for r in forecast.backtest_errors(recipe, recipe.forecast()).collect()}
    assert set(found) == set(backtest) and found
    for country, row in found.items():
        assert (row["mae_projected"], row["naive_mae"]) == pytest.approx((backtest[country]["mae"], backtest[country]["naive_mae"]))
        worse = row["mae_actual"] > row["naive_mae"], row["mae_projected"] > row["naive_mae"]
        assert row["weak_part"] == ("model" if worse[0] else "projection" if worse[1] else None)


def test_skill_by_tier(spark):
    """Errors made up for this test; country e has no tier and counts as tier 3."""
    errors = [("a", 1.0, 2.0, 0.5), ("b", 3.0, 2.0, -0.5), ("c", 0.0, 4.0, 1.0), ("d", 1.0, 0.0, None), ("e", 5.0, 0.0, None)]
    rows = spark.createDataFrame(errors, "country string, mae double, naive_mae double, skill double")
    tiers = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 3)], "country string, tier int")
    found = {r["tier"]: tuple(r)[1:] for r in forecast_review.skill_by_tier(rows, tiers).collect()}
    assert found == {1: (3, 2, pytest.approx(4 / 3), pytest.approx(8 / 3), pytest.approx(0.5), statistics.median([0.5, -0.5, 1.0]), True),
                     3: (2, 0, 3.0, 0.0, None, None, None)}


def test_outlook(spark):
    """Two countries and their series, made up for this test."""
    features = spark.createDataFrame([("a", 2019, 5.0, 1.0), ("a", 2020, 10.0, 2.0), ("a", 2021, 99.0, 9.0), ("b", 2018, 0.0, 4.0)],
                                     "country string, year int, co2emissions double, energyConsumption double")
    later = spark.createDataFrame([("a", 2030, 15.0, 1.0), ("b", 2030, 5.0, 8.0), ("b", 2029, 50.0, 80.0)], features.schema)
    found = sorted(map(tuple, forecast_review.outlook(features, later, later, 2020).collect()))
    assert found == [("a", 2020, 10.0, 15.0, 50.0, 2.0, 1.0, -50.0, 75.0, 1), ("b", 2018, 0.0, 5.0, None, 4.0, 8.0, 100.0, 25.0, 2)]


def test_emission_intensity(spark):
    """Rows made up for this test: a tie, a GDP of 0 and an imputed cell."""
    schema = "country string, year int, co2emissions double, gdp double"
    filled = spark.createDataFrame([("a", 2000, 2.0, 4.0), ("b", 2000, 1.0, 2.0), ("c", 2000, 9.0, 0.0), ("d", 2000, 1.0, 4.0), ("a", 2001, 1.0, 1.0)], schema)
    raw = spark.createDataFrame([("a", 2000, 2.0, 4.0), ("b", 2000, 1.0, None), ("c", 2000, 9.0, 0.0), ("d", 2000, 1.0, 4.0), ("a", 2001, None, 1.0)], schema)
    found = sorted(tuple(r)[:2] + tuple(r)[4:] for r in forecast_review.emission_intensity(filled, raw).collect())
    assert found == [("a", 2000, 500.0, 1, False), ("a", 2001, 1000.0, 1, True), ("b", 2000, 500.0, 1, True), ("c", 2000, None, None, False), ("d", 2000, 250.0, 3, False)]


def test_renewable_capacity(spark):
    """Plants and consumption made up for this test."""
    plants = spark.createDataFrame([("a", "wind", 3.0), ("a", "coal", 1.0), ("a", "solar", None), ("b", "hydro", None)], "country string, fuel string, capacity_mw double")
    used = spark.createDataFrame([("a", 2020, "renewables", 2.0), ("a", 2020, "wind", 2.0), ("a", 2020, "oil", 6.0), ("a", 2019, "oil", 50.0)],
                                 "country string, year int, source string, consumptionElectricity double")
    found = sorted(map(tuple, indicators.renewable_capacity_vs_consumption(plants, used).collect()))
    assert found == [("a", 4.0, 3.0, 75.0, 25.0, 50.0), ("b", 0.0, 0.0, None, None, None)]
