"""Unit errors, alias proposals, correlations, dashboards and CSV inputs against plain Python."""

from __future__ import annotations

import os
import statistics
import unicodedata

import numpy as np
import pytest

from carbonlens.plans import alias_review, indicators, lake, unit_errors
from carbonlens.plans.warehouse import Warehouse
from carbonlens.sources import schemas
from carbonlens.sources.csv_intake import read_records
from carbonlens.sources.store import CSV_WRITE_OPTIONS
from carbonlens.sources.tables import RawTables


def test_unit_errors_and_corrected_tables(spark, root):
    data_dir = os.path.join(root, "odd")
    found = {tuple(r) for r in unit_errors.run_repair_unit_errors(spark, data_dir).collect()}
    expected = set()
    for name, (country, year, kind) in unit_errors.SERIES.items():
        table = RawTables(spark, data_dir).stored(name)
        rows, corrected = table.toPandas(), spark.table(f"carbonlens.{name}_corrected").toPandas()
        wrong_cells = 0
        for column in unit_errors.measures(table):
            series: dict[tuple, dict[int, float]] = {}
            for c, y, k, v in zip(rows[country], rows[year], rows[kind] if kind else [None] * len(rows), rows[column]):
                if y == y and v > 0:
                    years = series.setdefault((c, k), {})
                    years[int(y)] = max(years.get(int(y), 0), v)
            for key, years in series.items():
                for y, v in years.items():
                    near = [years[other] for other in range(y - 5, y + 6) if other != y and other in years]
                    if len(near) >= 3 and v > 100 * statistics.median(near):
                        expected.add((name, column, *key, y, v, v / 1000))
                        same = (rows[country] == key[0]) & (rows[year] == y) & (rows[column] == v)
                        wrong_cells += int((same & (rows[kind] == key[1]) if kind else same).sum())
        assert len(rows) == len(corrected)
        numbers = [c for c in table.columns if rows[c].dtype == float]
        before, after = (np.sort(t[numbers].to_numpy(), axis=0) for t in (rows, corrected))
        assert bool(wrong_cells) == (not np.array_equal(before, after, equal_nan=True))
    assert found == expected and expected


def test_only_wrong_cells_are_corrected(spark):
    """Made-up series: a repeated row with the wrong value, and two cells that must stay."""
    rows = [("a", y, 10.0 + y % 3, float(y)) for y in range(2000, 2011)] + [("a", 2011, 9000.0, 1.0), ("a", 2011, 9000.0, 2.0), ("a", None, 9000.0, None)]
    table = spark.createDataFrame(rows, "country string, year int, v double, v_growth double")
    errors = unit_errors.unit_errors(table, "country", "year")
    assert [tuple(r) for r in errors.collect()] == [("v", "a", None, 2011, 9000.0, 9.0)]
    expected = [(c, y, 9.0 if y == 2011 else v, g) for c, y, v, g in rows]
    assert sorted(map(str, map(tuple, unit_errors.corrected(table, errors, "country", "year").collect()))) == sorted(map(str, expected))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_alias_proposals_match_brute_force(spark):
    """Country names made up for this test."""
    def form(name: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c)).strip(" ")
        return plain.removeprefix("the ").removesuffix(" (former)")

    countries = ["Arlandia", "Arlandio", "Bérance", "Oz", "Ur", "Norveg", "Sundara Isles"]
    aliases = [("Isles of Sundara", "Sundara Isles", "country"), ("C. America", "Central America", "region")]
    unmatched = ["ARLANDIA ", "Arlandi", "Bérance", "the Berence", "Oz (former)", "U", "Norge", "Isle of Sundara", "Atlantis", "World", "C. America", "",
                 "x" * 5000, "Norvegx"]
    known = [(c, c) for c in countries] + [(c, a) for a, c, kind in aliases if kind == "country"]
    expected = {}
    for name in set(unmatched) - {"World", "C. America"}:
        near: dict[str, int] = {}
        for country, spelling in known:
            near[country] = min(near.get(country, 99), edits(form(name)[:40], form(spelling)))
        best = [c for c in near if near[c] == min(near.values())]
        expected[name] = (best[0], near[best[0]], 3) if near[best[0]] <= 2 and len(best) == 1 else (None, None, 3)
    codes = spark.createDataFrame([(c, "", "") for c in countries], schemas.COUNTRY_CODES)
    found = alias_review.alias_suggestions(spark.createDataFrame([(n, r) for n in unmatched for r in (1, 2)], "name string, rows long"), codes,
                                           spark.createDataFrame(aliases, schemas.NAME_ALIASES))
    assert {r["name"]: tuple(r)[1:] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "levenshtein" in plan and "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def test_consumption_and_emissions_match_plain_python(spark, root):
    """With a constant series, ties, a gap and a short series, made up for this test."""
    series = {"a": [(2000 + i, x, y) for i, (x, y) in enumerate([(1, 5), (2, 5), (2, 4), (4, 3), (0, 9), (5, 2), (6, 1)])],
              "b": [(2000, 1, 1), (2001, 2, 2)], "c": [(2000 + i, 3, i + 1) for i in range(4)], "World": [(2000 + i, i + 1, 2 * i + 1) for i in range(5)]}
    rows = [(10 * n + i, c, "all_energy_types", y, float(a), float(b)) for n, (c, years) in enumerate(series.items()) for i, (y, a, b) in enumerate(years)]
    rows += [(999, "a", "all_energy_types", 2000, 50.0, 50.0), (1, "a", "coal", 2000, 7.0, 7.0), (2, "unlisted", "all_energy_types", 2000, 7.0, 7.0)]
    clean = spark.createDataFrame(rows, "rowIndex long, country string, source string, year int, consumptionElectricity double, co2emissions double")
    codes = spark.createDataFrame([(c, "", "") for c in "abc"], schemas.COUNTRY_CODES)
    found = {r["country"]: r for r in indicators.consumption_vs_emissions(clean, codes).collect()}
    assert set(found) == set(series)
    for country, years in series.items():
        kept = [(y, a, b) for y, a, b in years if a and b]
        x, y = (np.array([row[i] for row in kept], float) for i in (1, 2))
        before = {year: (a, b) for year, a, b in kept}
        assert found[country]["years"] == len(kept)
        assert found[country]["decoupled_years"] == sum(yr - 1 in before and a > before[yr - 1][0] and b < before[yr - 1][1] for yr, a, b in kept)
        if len(kept) < 3 or len(set(x)) == 1:
            assert tuple(found[country])[2:5] == (None, None, None)
            continue
        ranks = [np.array([(v < w).sum() + ((v == w).sum() + 1) / 2 for w in v]) for v in (x, y)]
        assert tuple(found[country])[2:5] == pytest.approx((np.corrcoef(x, y)[0, 1], np.corrcoef(*ranks)[0, 1], np.polyfit(x, y, 1)[0]))


def test_dashboard_tables_equal_the_single_queries(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    counts = dict(map(tuple, indicators.run_dashboard_build(spark, data_dir).collect()))
    assert set(counts) == set(indicators.DASHBOARD) and len(counts) == 16
    for name in ("co2_per_kwh", "consumption_overtake", "plants_vs_emissions"):
        alone = indicators.DASHBOARD[name](Warehouse(spark, data_dir))
        stored = spark.table(f"carbonlens.dashboard_{name}")
        assert counts[name] == alone.count() == stored.count() and alone.columns == stored.columns


def test_lake_jobs_read_csv_folders_like_parquet(spark, root, tmp_path):
    data_dir = os.path.join(root, "odd")
    for name in ("energy_co2", "energy_wide", "plants_raw"):
        RawTables(spark, data_dir).stored(name).write.options(**CSV_WRITE_OPTIONS).csv(str(tmp_path / f"{name}.csv"))
    for job in (lake.run_lake_energy, lake.run_lake_source, lake.run_lake_plants):
        from_parquet = job(spark, data_dir).collect()
        from_csv = job(spark, str(tmp_path)).collect()
        assert sorted(map(str, from_csv)) == sorted(map(str, from_parquet)) and from_csv


def test_broken_csv_records_are_set_aside(spark, tmp_path):
    """A delivery made up for this test, with columns in another order and broken lines."""
    (tmp_path / "one.csv").write_text('a,b,extra\n1," x, ""y"" ",z\n,"",z\nno,x,z\n1,x\n1,x,y,z\n')
    (tmp_path / "two.csv").write_text('b,"extra",a\nx,,2\nb,"extra",a\n')
    (tmp_path / "three.csv").write_text("1,x\n")
    rows = read_records(spark, str(tmp_path), schemas.struct(("a", schemas.I), ("b", schemas.S))).collect()
    assert sorted(((r["a"], r["b"]) for r in rows if r["reason"] is None), key=str) == [(1, ' x, "y" '), (2, "x"), (None, "")]
    broken = sorted((os.path.basename(r["file"]), r["raw"], r["reason"]) for r in rows if r["reason"])
    assert broken == [("one.csv", "1,x", "number of fields"), ("one.csv", "1,x,y,z", "number of fields"), ("one.csv", "no,x,z", "a is no int"),
                      ("three.csv", "1,x", "no header")]
