"""Operators on small invented rows with hand-computed results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carbonlens.functions import names
from carbonlens.functions.numeric import parse_plain_decimal, repair_decimal, round_half_even
from carbonlens.operators import mlp
from carbonlens.operators.reshape import dense_ids, rank_desc, unpivot_groups
from carbonlens.operators.rows import keep_greatest, keep_least
from carbonlens.plans import forecast, lake, quality
from carbonlens.plans.warehouse import patch_from_fallback, unpivot_sources


def test_round_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(0.0025,), (0.5015,), (2 * 293.07,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 3)).collect()]
    assert got == [0.002, 0.501, 586.14]


def test_keep_least_and_greatest_pick_whole_rows(spark):
    df = spark.createDataFrame([("a", 2, 9.0), ("a", 1, 5.0), ("b", 3, None), ("b", 3, 1.0)],
                               "k string, i int, v double")
    least = {r["k"]: (r["i"], r["v"]) for r in keep_least(df, ["k"], ["i"]).collect()}
    assert least["a"] == (1, 5.0)
    greatest = {r["k"]: (r["i"], r["v"]) for r in keep_greatest(df, ["k"], ["i", "v"]).collect()}
    assert greatest == {"a": (2, 9.0), "b": (3, 1.0)}


def test_keep_greatest_counts_null_as_oldest(spark):
    df = spark.createDataFrame([("k", None, 5), ("k", 1, 1)], "k string, t int, id int")
    assert keep_greatest(df, ["k"], ["t", "id"]).first()["id"] == 1


def test_canonicalize_is_whole_cell_and_exact(spark):
    # Names and aliases are made up for the test.
    aliases = spark.createDataFrame([("Timor", "Timor-Leste", "country"), ("natural_gas", "gas", "source")],
                                    "alias string, canonical string, domain string")
    df = spark.createDataFrame([("Timor",), ("Timor-Leste",), ("East Timor",), ("natural_gas",), (None,)],
                               "c string")
    got = [r[0] for r in names.canonicalize(df, "c", aliases, names.COUNTRY).collect()]
    assert sorted(got, key=str) == sorted(["Timor-Leste", "Timor-Leste", "East Timor", "natural_gas", None], key=str)


@pytest.mark.parametrize("old,new", [("_c0", "c0"), ("CO2_emission", "co2_emission"), ("Energy_type", "energy_type"),
                                     ("idCountry", "id_country"), ("gppd_idnr", "gppd_idnr"), ("A  b--C", "a_b_c")])
def test_snake_case(old, new):
    assert names.snake_case(old) == new


def test_snake_case_column_matches_python(spark):
    cols = ["_c0", "CO2_emission", "idCountry", "energyPerCapita", "x__Y"]
    df = spark.createDataFrame([(c,) for c in cols], "c string")
    got = [r[0] for r in df.select(names.snake_case_column(F.col("c"))).collect()]
    assert got == [names.snake_case(c) for c in cols]


def test_decimal_parsing(spark):
    rows = [("35.5",), ("-4",), ("NaN",), ("",), (" 12.5 ",), ("63,2564",), ("1,2,3",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(parse_plain_decimal(F.col("s")).alias("p"), repair_decimal(F.col("s")).alias("r")).collect()
    assert [r["p"] for r in out] == [35.5, -4.0, None, None, None, None, None, None]
    assert [r["r"] for r in out] == [35.5, -4.0, None, None, 12.5, 63.2564, None, None]


def test_unpivot_sources_gives_nine_rows_and_zero_coal_per_capita(spark):
    from carbonlens.sources.schemas import CLEAN_WIDE_COLUMNS
    values = {c: 1.0 for c in CLEAN_WIDE_COLUMNS[2:]}
    row = {"idCountry": 7, "year": 2000, **values}
    df = spark.createDataFrame([row])
    out = unpivot_sources(df, "idCountry").collect()
    assert len(out) == 9
    coal = [r for r in out if r["source"] == "coal"][0]
    assert coal["energyPerCapita"] == 0.0 and coal["consumptionElectricity"] == 1.0


def test_unpivot_groups_missing_measure_is_zero(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, a double, b double")
    out = unpivot_groups(df, ["id"], [("x", ("a", None)), ("y", ("b", "a"))], ["m1", "m2"]).collect()
    assert [(r["source"], r["m1"], r["m2"]) for r in out] == [("x", 2.0, 0.0), ("y", 3.0, 2.0)]


def test_patch_from_fallback(spark):
    facts = spark.createDataFrame(
        [("a", 0.0, 0.0, 1.0), ("b", 0.0, 2.0, 1.0), ("c", 0.0, 0.0, 1.0)],
        "k string, consumptionElectricity double, productionElectricity double, other double")
    fallback = spark.createDataFrame([("a", 4.0, 6.0), ("b", 4.0, 6.0), ("z", 9.0, 9.0)],
                                     "k string, consumptionElectricity double, productionElectricity double")
    out = {r["k"]: (r[1], r[2], r[3]) for r in patch_from_fallback(facts, fallback, ["k"]).collect()}
    assert out == {"a": (4.0, 6.0, 1.0), "b": (0.0, 2.0, 1.0), "c": (0.0, 0.0, 1.0)}


def test_join_count_sums_products_of_key_counts(spark):
    left = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    right = spark.createDataFrame([("x",), ("x",), ("x",), (None,), ("z",)], "k string")
    assert lake.join_count(left, right, "k", "k").first()[0] == 6


def test_dense_ids_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Z",), ("a",), ("É",)], "name string")
    got = [(r["name"], r["id"]) for r in dense_ids(df, ["name"], "id").orderBy("id").collect()]
    assert got == [("Z", 0), ("a", 1), ("b", 2), ("É", 3)]


def test_rank_desc_shares_ties_and_nulls_get_null(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 3.0), ("d", None)], "k string, v double")
    got = {r["k"]: r["r"] for r in df.select("k", rank_desc(F.col("v")).alias("r")).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": None}


def test_flag_outliers_iqr(spark):
    df = spark.createDataFrame([(f"c{v}", 2000, float(v)) for v in (1, 2, 3, 4, 100)],
                               "country string, year int, co2_per_capita double")
    got = {r["co2_per_capita"]: r["Outlier"] for r in quality.flag_outliers(df).collect()}
    assert got == {1.0: 1, 2.0: 1, 3.0: 1, 4.0: 1, 100.0: 0}


def test_error_metrics_worked_example(spark):
    df = spark.createDataFrame([("c", 1, 1.0, 2.0), ("c", 2, 2.0, 2.0), ("c", 3, 4.0, 2.0)],
                               "country string, year int, y double, p double")
    m = forecast.error_metrics(df, ["country"], "y", "p", "year").first()
    assert math.isclose(m["mae"], 1.0) and math.isclose(m["mse"], 5 / 3)
    assert math.isclose(m["mape"], 50.0) and math.isclose(m["mase"], 2 / 3)
    assert math.isclose(m["rmse"], math.sqrt(5 / 3))


def test_training_windows_counts_and_gaps(spark):
    rows = [("a", y, float(y)) for y in range(1980, 2021)]          # 41 consecutive years
    rows += [("b", y, 1.0) for y in range(1980, 1999)]              # 19 years: too short
    rows += [("c", y, 1.0) for y in list(range(1980, 2000)) + list(range(2001, 2021))]  # a gap in 2000
    df = spark.createDataFrame(rows, "country string, year int, v double")
    out = forecast.training_windows(df, "v").collect()
    counts = {}
    for r in out:
        counts[r["country"]] = counts.get(r["country"], 0) + 1
    assert counts == {"a": 22, "c": 2}
    first = [r for r in out if r["country"] == "a" and r["start_year"] == 1980][0]
    assert first["past"] == [float(y) for y in range(1980, 1990)]
    assert first["future"] == [float(y) for y in range(1990, 2000)]


def test_series_gaps(spark):
    df = spark.createDataFrame([("a", y) for y in (1980, 1981, 1984, 1984)], "country string, year int")
    r = forecast.series_gaps(df).first()
    assert (r["first_year"], r["last_year"], r["years_present"], r["missing_years"]) == (1980, 1984, 3, [1982, 1983])


def test_share_tiers_use_rounded_share(spark):
    aliases = spark.createDataFrame([], "alias string, canonical string, domain string")
    codes = spark.createDataFrame([(c, None, "Asia") for c in "abcd"], "country string, iso_code string, continent string")
    # World total 100: shares 1.996, 1.99, 1.0 and 0.99 percent.
    rows = [("World", 1990, 100.0), ("a", 1990, 1.996), ("b", 1990, 1.99), ("c", 1990, 1.0), ("d", 1990, 0.99)]
    co2 = spark.createDataFrame(rows, "country string, year int, co2 double")
    got = {r["country"]: r["tier"] for r in forecast.emission_share_tiers(co2, aliases, codes).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 3}


def test_holdout_sizes(spark):
    rows = [("t1", y, 1) for y in range(1980, 2021)] + [("t2", y, 2) for y in range(1980, 2021)]
    df = spark.createDataFrame(rows, "country string, year int, tier int")
    flags = forecast.holdout_flags(df)
    held = {r["country"]: r["n"] for r in flags.where("is_test").groupBy("country").agg(F.count("*").alias("n")).collect()}
    assert held == {"t1": 7, "t2": 9}
    again = {(r["country"], r["year"]) for r in forecast.holdout_flags(df).where("is_test").collect()}
    assert again == {(r["country"], r["year"]) for r in flags.where("is_test").collect()}


def test_scaling_reuses_tier_statistics_without_clipping(spark):
    hist = spark.createDataFrame([(1, v, v, v, v, v) for v in (10.0, 20.0)],
                                 "tier int, co2PerCapita double, gdp double, population double, "
                                 "energyConsumption double, co2emissions double")
    stats = forecast.tier_stats(hist)
    future = spark.createDataFrame([(1, 25.0, 25.0, 25.0, 25.0, 25.0)], hist.schema)
    r = forecast.scale(future, stats, forecast.FEATURES + [forecast.LABEL]).first()
    assert r["gdp"] == 1.5 and r["co2emissions"] == 1.5


def test_network_expression_equals_numpy(spark):
    rng = np.random.default_rng(1)
    weights = rng.normal(size=mlp.parameter_count(forecast.MODEL_SIZES))
    x = rng.normal(size=(5, 4))
    rows = [(weights.tolist(), *map(float, xi)) for xi in x]
    df = spark.createDataFrame(rows, "w array<double>, a double, b double, c double, d double")
    expr = forecast.network_output(F.col("w"), [F.col(c) for c in "abcd"])
    got = np.array([r[0] for r in df.select(expr).collect()])
    want = mlp.predict(weights, forecast.MODEL_SIZES, x, "tanh")[:, 0]
    assert np.allclose(got, want)


def test_mlp_learns_a_line():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, size=(64, 4))
    y = (x @ np.array([0.5, -0.2, 0.1, 0.3]))[:, None]
    fit = mlp.fit_mae(x, y, [4, 9, 5, 1], "tanh", np.random.default_rng(1), epochs=200, learning_rate=0.01)
    assert fit.loss < float(np.mean(np.abs(y - y.mean())))


def test_projection_beats_last_value_on_a_trend():
    years = np.arange(1980, 2021)
    values = 100.0 + 3.0 * (years - 1980)
    out = forecast.project_series(years, values, seed=3, last_year=2020)
    truth = 100.0 + 3.0 * (np.arange(2021, 2031) - 1980)
    assert np.all(np.isfinite(out))
    assert np.mean(np.abs(out - truth)) < np.mean(np.abs(values[-1] - truth))


def test_projection_of_short_series_repeats_last_value():
    out = forecast.project_series(np.arange(2015, 2021), np.arange(6.0), seed=1, last_year=2020)
    assert np.all(out == 5.0)


def test_delta_load_matches_brute_force(spark):
    from carbonlens.plans.feed import delta_load, load_delta_file

    rng = np.random.default_rng(5)
    n = 400
    base = pd.Timestamp("2023-01-01")
    files = rng.integers(0, 20, size=n)
    frame = pd.DataFrame({
        "country": rng.choice(["a", "b", "c"], size=n),
        "year": rng.integers(2000, 2004, size=n).astype("int32"),
        "source": rng.choice(["coal", "gas"], size=n),
        "consumption": rng.normal(size=n), "production": rng.normal(size=n), "co2emissions": rng.normal(size=n),
        "changed_at": [base + pd.Timedelta(hours=int(f) * 24 - int(rng.integers(0, 400))) for f in files],
        "record_id": np.arange(n, dtype="int64"),
        "file_name": [f"f{f:03d}" for f in files],
        "loaded_at": [base + pd.Timedelta(hours=int(f) * 24 + int(rng.integers(0, 5))) for f in files],
    })
    frame.loc[rng.choice(n, 10, replace=False), "changed_at"] = pd.NaT
    want = sorted(brute_force_delta_load(frame))
    lines = spark.createDataFrame(frame)
    assert sorted(r["record_id"] for r in delta_load(lines).collect()) == want
    target = lines.limit(0).select(*[c for c in lines.columns if c != "loaded_at"])
    for name in sorted(frame["file_name"].unique()):
        added = load_delta_file(target, lines.where(F.col("file_name") == name)).checkpoint()
        target = target.unionByName(added.select(*target.columns)).cache()
        again = load_delta_file(target, lines.where(F.col("file_name") == name))
        assert again.count() == 0
    assert sorted(r["record_id"] for r in target.collect()) == want


def brute_force_delta_load(frame):
    """One file at a time, written as plainly as possible."""
    target = {}
    for name in sorted(frame["file_name"].unique()):
        mark = max((r["changed_at"] for r in target.values()), default=None)
        lines = frame[frame["file_name"] == name]
        lines = lines[lines["changed_at"].notna()]
        if mark is not None:
            lines = lines[lines["changed_at"] > mark]
        best = {}
        for _, r in lines.iterrows():
            k = (r["country"], r["year"], r["source"])
            if k not in best or (r["loaded_at"], r["record_id"]) < (best[k]["loaded_at"], best[k]["record_id"]):
                best[k] = r
        for k, r in best.items():
            if k not in target:
                target[k] = r
    return [int(r["record_id"]) for r in target.values()]


def test_skew_safe_scans_match_windows(spark):
    from pyspark.sql import Window

    from carbonlens.operators.scan import number_within, running_max_before

    # One hot key with most rows, a few small keys and a null key.
    rows = [("hot", i, float((i * 7919) % 101)) for i in range(500)]
    rows += [(k, i, float(i)) for k in ("a", "b") for i in range(5)] + [(None, 1, 3.0), (None, 2, 1.0)]
    df = spark.createDataFrame(rows, "k string, o int, v double")
    got = number_within(df, ["k"], ["o"], "seq", partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    got = running_max_before(df, ["k"], ["o"], F.col("v"), "m", partitions=7)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_running_max_crosses_slices_without_shuffling_rows_again(spark):
    """Two large keys beside each other, null keys and values, rows that come twice, and no rows."""
    from pyspark.sql import Window

    from carbonlens.operators.scan import running_max_before

    rows = [(k, n, i, None if i % 3 else float((i * 7919) % 101)) for k, n in (("a", 1), ("a", None), (None, 1)) for i in range(200)]
    df = spark.createDataFrame([*rows, *[(f"k{i}", i, 0, 1.0) for i in range(50)]], "k string, n int, o int, v double")
    revision, w = F.struct("v", "o"), Window.partitionBy("k", "n").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = running_max_before(df, ["k", "n"], ["o"], revision, "m", partitions=9)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, got.collect())) == sorted(map(str, df.withColumn("m", F.max(revision).over(w)).collect()))
        twice = running_max_before(df.union(df), ["k", "n"], ["o"], F.col("k"), "m", partitions=9)
        assert twice.where("m IS NULL AND k IS NOT NULL").count() == df.where("k IS NOT NULL").select("k", "n").distinct().count()
        assert running_max_before(df.limit(0), ["k", "n"], ["o"], revision, "m").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_round_trip_keeps_spaces_empty_strings_and_nulls(spark):
    from carbonlens.sources.csv import read_csv, read_csv_strings
    from carbonlens.sources.store import TableStore

    # Rows made up for the test: spaces, commas, quotes, accents, empty and null text.
    rows = [(1, " padded ", "a,b", 2.5), (2, "", 'say "hi"', None), (3, None, "Süd", -1.0)]
    df = spark.createDataFrame(rows, "id int, name string, note string, v double")
    store = TableStore.for_session(spark)
    store.write_csv(df, "csv_round_trip", single_file=True)
    path = store.path("csv_round_trip").rsplit("=", 1)[0] + "=" + store.run + "-1"
    back = read_csv(spark, path, df.schema).orderBy("id").collect()
    # Spark's CSV reader reads an empty string back as null.
    assert [tuple(r) for r in back] == [rows[0], (2, None, 'say "hi"', None), rows[2]]
    text = read_csv_strings(spark, path, df.columns).orderBy("id").collect()
    assert [r["v"] for r in text] == ["2.5", None, "-1.0"]
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["id"] == "int"


def test_tree_imputation_beats_mean_fill(spark):
    rng = np.random.default_rng(7)
    n = 300
    base = rng.uniform(0, 10, size=n)
    frame = pd.DataFrame({"k": np.arange(n), "a": base, "b": 2 * base + rng.normal(0, 0.1, n),
                          "c": base ** 2 + rng.normal(0, 0.5, n), "d": rng.normal(0, 1, n)})
    hidden = rng.choice(n, 40, replace=False)
    truth = frame.loc[hidden, "b"].to_numpy()
    masked = frame.copy()
    masked["b"] = masked["b"].astype(object)
    masked.loc[hidden, "b"] = None
    df = spark.createDataFrame(masked.astype({"b": float}))
    filled = forecast.iterative_impute(df, ["a", "b", "c", "d"]).toPandas().set_index("k").loc[hidden, "b"]
    mean_fill = np.nanmean(masked["b"].astype(float))
    assert np.mean(np.abs(filled.to_numpy() - truth)) < 0.5 * np.mean(np.abs(mean_fill - truth))
    observed = masked.drop(index=hidden)
    kept = forecast.iterative_impute(df, ["a", "b", "c", "d"]).toPandas().set_index("k").loc[observed.index]
    assert np.allclose(kept["b"].to_numpy(), observed["b"].astype(float).to_numpy())


def test_extend_dim_country_keeps_ids_and_numbers_new_members(spark):
    from carbonlens.plans.warehouse import extend_dim_country

    # Country names, codes and aliases made up for the test.
    previous = spark.createDataFrame([(0, "AAA", "Alpha"), (1, None, "Beta"), (5, "CCC", "Gamma")],
                                     "idCountry int, iso_code string, country string")
    wide = spark.createDataFrame([("Alpha", "ZZZ"), ("Beta", "BBB"), ("Gamma", "CCC"), ("Republic of Delta", "DDD"),
                                  ("Epsilon", None), ("Unlisted", "UUU")], "country string, iso_code string")
    codes = spark.createDataFrame([(c, None, "Asia") for c in ("Alpha", "Beta", "Gamma", "Delta", "Epsilon")],
                                  "country string, iso_code string, continent string")
    aliases = spark.createDataFrame([("Republic of Delta", "Delta", "country")],
                                    "alias string, canonical string, domain string")
    out = {r["country"]: (r["idCountry"], r["iso_code"], r["is_new"])
           for r in extend_dim_country(previous, wide, codes, aliases).collect()}
    assert out == {"Alpha": (0, "AAA", False), "Beta": (1, None, False), "Gamma": (5, "CCC", False),
                   "Delta": (6, "DDD", True), "Epsilon": (7, None, True)}
    empty = previous.limit(0)
    first = {r["country"]: r["idCountry"] for r in extend_dim_country(empty, wide, codes, aliases).collect()}
    assert first == {"Alpha": 0, "Beta": 1, "Delta": 2, "Epsilon": 3, "Gamma": 4}


def test_normalize_names_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "fooBar int, foo_bar int")
    with pytest.raises(ValueError, match="foo_bar"):
        quality.name_mapping({"t": df})
    ok = spark.createDataFrame([(1, 2)], "idCountry int, CO2_emission int")
    assert [r[3] for r in quality.name_mapping({"t": ok})] == ["id_country", "co2_emission"]


def test_column_profile_counts_rows_and_non_nulls(spark):
    from carbonlens.plans.quality import column_profile

    tables = {"plants": spark.createDataFrame([("a", 1), (None, 2), ("a", None)], "`fuel type` string, mw int"),
              "empty": spark.createDataFrame([], "year int")}
    found = column_profile(tables).select("table_name", "column_name", "position", "row_count", "non_null").collect()
    assert sorted(map(tuple, found)) == [("empty", "year", 1, 0, 0), ("plants", "fuel type", 1, 3, 2), ("plants", "mw", 2, 3, 2)]


def test_sparse_countries_are_those_above_the_threshold(spark):
    from carbonlens.plans.forecast import IMPUTED, sparse_countries

    cells = len(IMPUTED)
    full, hollow = (1.0,) * cells, (None,) * cells
    rows = [("whole", *full), ("whole", *full), ("half", *full), ("half", *hollow), ("one gap", None, *full[1:])]
    merged = spark.createDataFrame(rows, "country string, " + ", ".join(f"{c} double" for c in IMPUTED))
    found = {r["country"]: (r["rows"], r["missing_share"], r["excluded"]) for r in sparse_countries(merged, 0.3).collect()}
    assert found == {"whole": (2, 0.0, False), "half": (2, 0.5, True), "one gap": (1, pytest.approx(1 / cells), False)}
    exactly = sparse_countries(merged.where("country = 'half'"), 0.5).first()
    assert not exactly["excluded"]


def test_projection_of_a_history_that_ends_early_repeats_its_last_value():
    years = np.arange(1970, 2016)
    out = forecast.project_series(years, np.linspace(1.0, 9.0, len(years)), seed=3, last_year=2020)
    assert out.tolist() == [9.0] * 10


def test_replacing_a_table_moves_it_to_the_new_version_without_dropping_it(spark):
    from carbonlens.sources.store import TableStore

    store = TableStore.for_session(spark)
    for fmt in ("parquet", "csv"):
        name = f"swapped_{fmt}"
        assert store.replace_table(spark.range(3), name, fmt).count() == 3
        spark.sql(f"ALTER TABLE {store.qualified(name)} SET TBLPROPERTIES ('note' = 'same table')")
        assert store.replace_table(spark.range(5), name, fmt).count() == 5
        assert spark.table(store.qualified(name)).count() == 5
        assert spark.sql(f"SHOW TBLPROPERTIES {store.qualified(name)} ('note')").first()["value"] == "same table"
    wider = spark.range(2).selectExpr("id", "'x' AS label")
    assert store.replace_table(wider, "swapped_parquet").columns == ["id", "label"]
