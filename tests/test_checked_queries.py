"""Queries without a fixed answer, checked against brute force or their laws."""

from __future__ import annotations

import math
import os
import uuid
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carbonlens.plans import feed, forecast, quality
from carbonlens.sources import schemas
from carbonlens.sources.store import CSV_WRITE_OPTIONS, TableStore
from carbonlens.sources.tables import RawTables
from carbonlens.streaming.daily_load import TIMESTAMPS, DailyFactLoad

from .test_operators import brute_force_delta_load


def _pandas(spark, df):
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.fixture(scope="module")
def small(root):
    return os.path.join(root, "sf0.01")


def test_delta_load_matches_one_file_at_a_time(spark, small):
    got = feed.run_feed_delta_load(spark, small)
    _, valid = feed._feed(spark, small)
    frame = _pandas(spark, valid)
    want = brute_force_delta_load(frame)
    assert sorted(r["record_id"] for r in got.collect()) == sorted(want)
    keys = got.groupBy("country", "year", "source").count()
    assert keys.where("count > 1").count() == 0


def test_daily_profile_is_close_and_exact_when_small(spark, small):
    got = _pandas(spark, feed.run_feed_daily_profile_approx(spark, small)).set_index("file_name")
    raw = pd.read_parquet(os.path.join(small, "energy_deltas.parquet"))
    rows = raw.groupby("file_name").size()
    countries = raw.dropna(subset=["country"]).groupby("file_name")["country"].nunique()
    keys = (raw.dropna(subset=["country", "year", "source"])
            .drop_duplicates(["file_name", "country", "year", "source"]).groupby("file_name").size())
    assert (got["rows"] == rows.reindex(got.index)).all()
    for exact, approx in ((countries, got["countries"]), (keys, got["keys"])):
        exact = exact.reindex(got.index).fillna(0)
        small_ones = exact < 100
        assert (approx[small_ones] == exact[small_ones]).all()
        assert (abs(approx - exact) <= 0.05 * exact).all()


def _within_rank(values, v, target, n):
    ordered = np.sort(values)
    positions = np.flatnonzero(ordered == v) + 1
    tolerance = max(1, 0.01 * n)
    return any(abs(p - target) <= tolerance for p in positions)


def test_per_capita_quantiles_lie_at_their_ranks(spark, small):
    got = _pandas(spark, quality.run_per_capita_quantiles_approx(spark, small))
    values = _pandas(spark, quality.listed_per_capita(*_co2_inputs(spark, small), 1980))
    for _, r in got.iterrows():
        vs = values[values["year"] == r["year"]]["co2_per_capita"].to_numpy()
        assert r["countries"] == len(vs)
        assert _within_rank(vs, r["p50"], 0.5 * len(vs), len(vs))
        assert _within_rank(vs, r["p90"], 0.9 * len(vs), len(vs))


def _co2_inputs(spark, data_dir):
    from carbonlens.sources.tables import RawTables
    raw = RawTables(spark, data_dir)
    return raw.co2_wide, raw.country_codes, raw.name_aliases


def test_source_outliers_fences_and_counts(spark, small):
    got = _pandas(spark, feed.run_outlier_flags_approx(spark, small))
    _, valid = feed._feed(spark, small)
    values = _pandas(spark, feed.distinct_lines(valid).where("consumption is not null").select("source", "consumption"))
    for _, r in got.iterrows():
        vs = values[values["source"] == r["source"]]["consumption"].to_numpy()
        n = len(vs)
        assert r["rows"] == n
        assert _within_rank(vs, r["q1"], 0.25 * n, n) and _within_rank(vs, r["q3"], 0.75 * n, n)
        iqr = r["q3"] - r["q1"]
        assert math.isclose(r["lower_fence"], r["q1"] - 1.5 * iqr) and math.isclose(r["upper_fence"], r["q3"] + 1.5 * iqr)
        assert r["outliers"] == int(((vs < r["lower_fence"]) | (vs > r["upper_fence"])).sum())


@pytest.fixture(scope="module")
def recipe(spark, root):
    return forecast.Recipe(spark, os.path.join(root, "sf0.001"))


def test_feature_table_keeps_observed_cells_and_stays_in_range(spark, recipe):
    raw = recipe.raw
    merged = _pandas(spark, forecast.merged_features(
        forecast.co2_panel(raw.co2_wide, raw.name_aliases, raw.country_codes),
        forecast.energy_totals(raw.energy_co2, raw.name_aliases, raw.country_codes)))
    features = _pandas(spark, recipe.features())
    assert not features[forecast.IMPUTED].isna().any().any()
    assert not features.duplicated(["country", "year"]).any()
    joined = features.merge(merged, on=["country", "year"], suffixes=("", "_raw"))
    assert len(joined) == len(features)
    for c in forecast.IMPUTED:
        seen = joined[f"{c}_raw"].notna()
        assert np.allclose(joined.loc[seen, c], joined.loc[seen, f"{c}_raw"])
        lo, hi = merged[c].min(), merged[c].max()
        assert ((features[c] >= lo - 1e-9) & (features[c] <= hi + 1e-9)).all()


def test_forecast_has_ten_finite_years_per_model_and_repeats(spark, recipe):
    out = _pandas(spark, recipe.forecast())
    models = _pandas(spark, recipe.models())
    assert len(models) == models["country"].nunique()
    assert all(len(w) == 101 for w in models["weights"])
    assert models["best_epoch"].between(1, 100).all()
    assert (out.groupby("country")["year"].apply(sorted).apply(lambda ys: ys == list(range(2021, 2031)))).all()
    assert set(out["country"]) == set(models["country"])
    assert np.isfinite(out["co2emissions"]).all()
    again = _pandas(spark, forecast.emissions_forecast(recipe.features(), recipe.projected(), recipe.models(),
                                                       recipe.tiers()))
    merged = out.merge(again, on=["country", "year"])
    assert np.allclose(merged["co2emissions_x"], merged["co2emissions_y"])


def test_holdout_metrics_laws(spark, recipe):
    m = _pandas(spark, forecast.holdout_metrics(forecast.score(recipe.model_rows(), recipe.models())))
    assert np.allclose(m["rmse"], np.sqrt(m["mse"]))
    assert (m["mae"] <= m["rmse"] + 1e-12).all()
    sizes = _pandas(spark, recipe.model_rows().groupBy("country").count())
    for _, r in m.merge(sizes, on="country").iterrows():
        f = forecast.HOLDOUT_TIER1 if r["tier"] == 1 else forecast.HOLDOUT_OTHER
        assert r["n_test"] == math.ceil(r["count"] * f)


def test_history_with_forecast_anchors_on_last_actual(spark, recipe):
    h = _pandas(spark, forecast.history_with_forecast(recipe.features(), recipe.forecast()))
    for country, g in h.groupby("country"):
        actual = g[g["kind"] == "actual"].sort_values("year")
        fc = g[g["kind"] == "forecast"].sort_values("year")
        assert fc.iloc[0]["year"] == actual.iloc[-1]["year"]
        assert fc.iloc[0]["co2emissions"] == actual.iloc[-1]["co2emissions"]
        assert list(fc["year"].iloc[1:]) == list(range(2021, 2031))


def test_warehouse_keys_unique_facts_resolve_and_rerun_is_identical(spark, small):
    from carbonlens.plans.warehouse import Warehouse, build_warehouse
    from carbonlens.sources.store import TableStore

    store = TableStore.for_session(spark)
    counts = {r["table_name"]: r["rows"] for r in build_warehouse(spark, small, store).collect()}
    keys = {
        "dim_country": ["idCountry"], "dim_source": ["idSource"], "dim_region": ["idRegion"],
        "fact_emission": ["idCountry", "year", "idSource"], "fact_plant": ["idCountry", "namePlant"],
        "fact_population": ["idCountry", "year"], "fact_source_country": ["idCountry", "year", "idSource"],
        "fact_emission_region": ["idRegion", "year"], "fact_source_region": ["idRegion", "year", "idSource"],
    }
    first = {name: sorted(map(tuple, spark.table(store.qualified(name)).collect()), key=str)
             for name in keys}
    for name, key in keys.items():
        table = spark.table(store.qualified(name))
        assert table.count() == counts[name]
        assert table.groupBy(*key).count().where("count > 1").count() == 0
    dims = {"idCountry": "dim_country", "idSource": "dim_source", "idRegion": "dim_region",
            "idPrimaryFuel": "dim_source"}
    for name in [n for n in keys if n.startswith("fact_")]:
        fact = spark.table(store.qualified(name))
        for col, dim in dims.items():
            if col in fact.columns:
                dim_ids = spark.table(store.qualified(dim)).selectExpr(
                    f"{'idSource' if col == 'idPrimaryFuel' else col} AS {col}")
                assert fact.join(dim_ids, col, "left_anti").count() == 0, (name, col)
    build_warehouse(spark, small, TableStore.for_session(spark))
    again = {name: sorted(map(tuple, spark.table(store.qualified(name)).collect()), key=str)
             for name in keys}
    assert again == first
    assert Warehouse.TABLES == list(keys)


def test_upsert_log_merges_per_file_equal_one_merge_and_replays_add_nothing(spark, root):
    from pyspark.sql import functions as F

    from carbonlens.sources.store import TableStore

    data_dir = os.path.join(root, "sf0.001")
    _, valid = feed._feed(spark, data_dir)
    files = [r[0] for r in valid.select("file_name").distinct().orderBy("file_name").limit(12).collect()]
    lines = valid.where(F.col("file_name").isin(files))
    store = TableStore.for_session(spark)
    schema = feed.upsert_log_schema(valid)
    for name in files:
        feed.upsert_into_log(store, "one_by_one", lines.where(F.col("file_name") == name))
    size = store.read("one_by_one", schema).count()
    feed.upsert_into_log(store, "one_by_one", lines.where(F.col("file_name") == files[3]))
    assert store.read("one_by_one", schema).count() == size
    feed.upsert_into_log(store, "all_at_once", lines)
    one = feed.latest_revision(store.read("one_by_one", schema)).collect()
    once = feed.latest_revision(store.read("all_at_once", schema)).collect()
    want = feed.latest_revision(lines).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, once)) == sorted(map(tuple, want))


def test_daily_loads_extend_what_an_earlier_store_left(spark, root):
    from pyspark.sql import functions as F

    from carbonlens.sources.store import TableStore

    raw, valid = feed._feed(spark, os.path.join(root, "sf0.001"))
    files = [r[0] for r in raw.select("file_name").distinct().orderBy("file_name").limit(6).collect()]
    raw, valid = (df.where(F.col("file_name").isin(files)).cache() for df in (raw, valid))
    history = f"daily-{uuid.uuid4().hex}"
    for some in (files[:3], files[2:]):  # the third file comes twice
        store = TableStore.for_session(spark, history=history)
        for name in some:
            feed.load_daily_file(store, raw, valid, name)
            feed.upsert_into_log(store, "daily_revisions", valid.where(F.col("file_name") == name))
    store = TableStore.for_session(spark, history=history)
    target = store.read("feed_daily_target", feed.delta_load_schema(valid)).collect()
    assert sorted(map(str, target)) == sorted(map(str, feed.delta_load(valid).collect()))
    log = store.read("feed_daily_log", feed.LOAD_LOG).orderBy("file_name").collect()
    assert [r["file_name"] for r in log] == files
    assert sum(r["rows_read"] for r in log) == raw.count() and sum(r["rows_valid"] for r in log) == valid.count()
    assert sum(r["rows_inserted"] for r in log) == log[-1]["table_rows"] == len(target)
    revisions = feed.latest_revision(store.read("daily_revisions", feed.upsert_log_schema(valid)))
    assert sorted(map(str, revisions.collect())) == sorted(map(str, feed.latest_revision(valid).collect()))
    assert TableStore.for_session(spark).read("feed_daily_log", feed.LOAD_LOG).isEmpty()


def test_daily_csv_loads_log_every_line_and_store_one_file_per_year(spark, tmp_path):
    """Lines made up for the test: an unknown country, World, no year, no file name, and one line twice."""
    countries = spark.createDataFrame([(i, None, f"c{i}") for i in range(20)], "idCountry int, iso_code string, country string")
    sources = spark.createDataFrame([(2, "coal"), (8, "oil")], "idSource int, source string")
    aliases = spark.createDataFrame([("c one", "c1", "country")], "alias string, canonical string, domain string")
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    keys = [(f"c{i}", year, source) for i in range(20) for year in (2000, 2001) for source in ("coal", "oil")]
    keys += [("c one", 2000, "coal"), ("nowhere", 1990, "coal"), ("World", 2000, "coal"), ("c1", None, "coal")]
    rows = [(n, "a", at, None, "x", *key, 1.0, -1.0, None if n % 2 else 5.0) for n, key in enumerate(keys)]
    rows += [rows[0], (99, None, at, at, "x", "c1", 2002, "coal", 1.0, 1.0, 7.0)]
    spark.createDataFrame(rows, schemas.ENERGY_DELTAS).repartition(3).write.options(**CSV_WRITE_OPTIONS, timestampFormat=TIMESTAMPS).csv(str(tmp_path / "feed"))
    load = DailyFactLoad(TableStore(spark, str(tmp_path / "store")), countries.select("country"), aliases, countries, sources)
    load.start(spark.createDataFrame([(0, 2000, 2, 3.0)], "idCountry int, year int, idSource int, co2emissions double"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = load.run(str(tmp_path / "feed"), str(tmp_path / "progress"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {(int(c[1:]), y, 2 if s == "coal" else 8): (0.0 if n % 2 else 5.0, "a") for n, (c, y, s) in enumerate(keys[:80])}
    want |= {(0, 2000, 2): (3.0, None), (1, 2002, 2): (7.0, None)}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want and found.count() == len(want)
    assert {tuple(r) for r in load.log().collect()} == {("a", 85, 83, 79), (None, 1, 0, 0)}
    assert found.where("year = 2001").select(F.input_file_name()).distinct().count() == 1


def test_audit_trail_of_replayed_late_and_unchanged_lines(spark, tmp_path):
    """Lines made up for the test; the first three arrive a run earlier than the rest."""
    day = lambda n: datetime(2024, 1, n, tzinfo=timezone.utc)
    line = lambda n, file, loaded, changed, *values: (n, file, day(loaded), changed and day(changed), "x", "c", 2000, "coal", *values)
    rows = [line(1, "a", 1, 3, 1.0, 1.0, 1.0), line(1, "b", 2, 9, 9.0, 9.0, 9.0), line(2, "b", 2, 2, 5.0, 5.0, 5.0), line(3, "b", 3, None, 5.0, 5.0, 5.0),
            line(4, "c", 4, 4, 1.0, 1.0, 1.0), line(5, "c", 4, 5, None, 1.0, 1.0), line(5, "c", 4, 5, None, 1.0, 1.0), line(6, "c", 4, 6, None, 1.0, 2.0)]
    store = TableStore(spark, str(tmp_path / "store"))
    for part in (rows[:3], rows, rows):
        trail = feed.extend_audit(store, spark.createDataFrame(part, schemas.ENERGY_DELTAS))
    found = trail.orderBy("record_id").select("record_id", "action", "old_consumption", "old_co2emissions", "new_consumption", "new_co2emissions").collect()
    assert [tuple(r) for r in found] == [(1, "insert", None, None, 1.0, 1.0), (5, "update", 1.0, 1.0, None, 1.0), (6, "update", None, 1.0, None, 2.0)]
    assert sorted(r[0] for r in store.read("feed_applied", "record_id long").collect()) == [1, 2, 3, 4, 5, 6]


def test_model_tiers_are_the_share_tiers(spark, recipe):
    models = {r["country"]: r["tier"] for r in recipe.models().collect()}
    tiers = {r["country"]: r["tier"] for r in forecast.run_emission_share_tiers(spark, recipe.raw.data_dir).collect()}
    assert models and all(tiers.get(c, 3) == t for c, t in models.items())


def test_quarantines_split_inputs_into_good_and_bad(spark, small):
    from carbonlens.sources.tables import RawTables

    raw = RawTables(spark, small)
    bad = quality.run_quarantine_rows(spark, small).count()
    good = spark.table("carbonlens.plants_clean").count()
    assert good + bad == raw.plants_raw.select("gppd_idnr").distinct().count()
    assert spark.table("carbonlens.plants_quarantine").where("size(reasons) = 0").count() == 0
    bad_lines = feed.run_feed_quarantine(spark, small).count()
    good_lines = spark.table("carbonlens.feed_good").count()
    assert good_lines + bad_lines == raw.energy_deltas.select("file_name", "record_id").distinct().count()


@pytest.mark.parametrize("job, name", [(feed.run_fact_upsert, "feed_file_merges"), (feed.run_audit_changes, "feed_audit"),
                                       (feed.run_load_log, "feed_load_log"), (feed.run_feed_delta_load, "feed_delta_target")])
def test_later_sessions_extend_the_feed_tables(spark, root, tmp_path, job, name):
    """Half of the feed, then all of it, gives the table of one run; a third run adds nothing."""
    data_dir, half = os.path.join(root, "odd"), tmp_path / "half"
    raw = RawTables(spark, data_dir)
    for table in ("country_codes", "name_aliases"):
        raw.stored(table).write.parquet(str(half / f"{table}.parquet"))
    raw.stored("energy_deltas").where("file_name < 'energy_delta_20240101'").write.parquet(str(half / "energy_deltas.parquet"))
    whole = sorted(map(str, job(spark, data_dir).collect()))
    history = f"test-{name}-{tmp_path.name}"
    assert 0 < job(spark, str(half), history=history).count() <= len(whole)
    for _ in range(2):
        found = job(spark, data_dir, history=history)
        assert sorted(map(str, found.collect())) == whole
        rows = spark.table(f"carbonlens.{name}").count()
    assert rows == spark.table(f"carbonlens.{name}").distinct().count()
