"""Emissions forecasting for every country in parallel.

The recipe:

1. ``feature_table``: emissions, economy and energy per country and year
   from 1980, sparse countries removed, gaps imputed by iterative
   regression (MLlib trees pooled over all countries).
2. ``emission_share_tiers``: countries ranked by their share of global CO2
   and cut into three tiers; scaling statistics are per tier.
3. ``project_features``: per country and feature, a small network maps ten
   years to the next ten and projects the features for the forecast years.
4. ``fit_entity_models``: per country, a 4-9-5-1 network regresses scaled
   emissions on four scaled features; the epoch with the least hold-out
   loss is kept. One row of weights per country forms the model table.
5. ``emissions_forecast``: every model is applied to its projected features
   with Spark column expressions (no Python at scoring time) and the label
   scaling is undone.

Spark partitions every step by entity; the Python work (fitting one tiny
network) happens inside grouped-map tasks, one entity per group, and entity
groups are hash-partitioned explicitly so they are spread over all cores.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions import names
from carbonlens.functions.numeric import TONNES_PER_MT, TWH_PER_QUAD, round_half_even
from carbonlens.operators import mlp
from carbonlens.operators.rows import keep_greatest, keep_least
from carbonlens.plans.warehouse import ALL_SOURCES, WORLD, listed
from carbonlens.session import checkpoint_root
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import RawTables

FIRST_YEAR = 1980
LAST_HISTORY_YEAR = 2020
HORIZON = 10
WINDOW = 10
FEATURES = ["co2PerCapita", "gdp", "population", "energyConsumption"]
LABEL = "co2emissions"
IMPUTED = ["co2emissions", "co2PerCapita", "gdp", "population", "energyConsumption", "energyProduction"]
FEATURE_COLUMNS = ["country", "co2emissions", "year", "co2PerCapita", "gdp", "population",
                   "energyConsumption", "energyProduction"]
# Emission model: 4 inputs, tanh hidden layers of 9 and 5, one linear output.
MODEL_SIZES = [4, 9, 5, 1]
# Feature projection model: ten past values, 32 ReLU units, ten future values.
PROJECTION_SIZES = [WINDOW, 32, HORIZON]
# Hold-out fraction per tier (tier 1 and the others).
HOLDOUT_TIER1, HOLDOUT_OTHER = 0.15, 0.20
SPARSE_THRESHOLD = 0.3


# ---------------------------------------------------------------- inputs

def co2_panel(co2_wide: DataFrame, aliases: DataFrame, country_codes: DataFrame,
              first_year: int = FIRST_YEAR) -> DataFrame:
    """co2_wide of listed countries from ``first_year``, one row per country and year."""
    df = co2_wide.where(F.col("year") >= first_year).select("country", "year", "co2", "co2_per_capita", "gdp",
                                                             "population")
    df = listed(names.canonicalize(df, "country", aliases, names.COUNTRY), "country", country_codes).distinct()
    return keep_greatest(df, ["country", "year"], ["co2", "co2_per_capita", "gdp", "population"])


def energy_totals(energy_co2: DataFrame, aliases: DataFrame, country_codes: DataFrame,
                  first_year: int = FIRST_YEAR) -> DataFrame:
    """All-sources energy (TWh, rounded) per listed country and year; first row in file order."""
    df = energy_co2.where((F.col("Energy_type") == ALL_SOURCES) & (F.col("Year") >= first_year)).select(
        "_c0", F.col("Country").alias("country"), F.col("Year").alias("year"),
        round_half_even(F.col("Energy_consumption") * F.lit(TWH_PER_QUAD), 3).alias("energyConsumption"),
        round_half_even(F.col("Energy_production") * F.lit(TWH_PER_QUAD), 3).alias("energyProduction"))
    df = listed(names.canonicalize(df, "country", aliases, names.COUNTRY), "country", country_codes)
    return keep_least(df, ["country", "year"], ["_c0"]).drop("_c0")


def merged_features(panel: DataFrame, energy: DataFrame) -> DataFrame:
    """co2_wide rows left-joined to energy totals; emissions in tonnes; gaps still null."""
    joined = panel.join(energy, ["country", "year"], "left")
    return joined.select("country", (F.col("co2") * F.lit(TONNES_PER_MT)).alias("co2emissions"), "year",
                         F.col("co2_per_capita").alias("co2PerCapita"), "gdp", "population",
                         "energyConsumption", "energyProduction")


def sparse_countries(merged: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Share of missing feature cells per country; excluded above ``threshold``."""
    missing = sum(F.col(c).isNull().cast("int") for c in IMPUTED)
    per = merged.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("__missing"))
    share = F.col("__missing") / (F.col("rows") * F.lit(float(len(IMPUTED))))
    return per.select("country", "rows", share.alias("missing_share"), (share > threshold).alias("excluded"))


# ---------------------------------------------------------------- imputation

def iterative_impute(df: DataFrame, columns: list[str], max_depth: int = 5,
                     seed: int = 42, tolerance: float = 1e-3) -> DataFrame:
    """Fill nulls in ``columns`` by regressing each on the others, round after round.

    Start from the column means. In each round, every column with gaps gets
    one MLlib regression tree (random feature subsets of size sqrt), fitted
    on the rows where that column is observed against the other columns'
    current values; its predictions replace the missing cells. The trees of
    one round are independent, so they are fitted concurrently as separate
    Spark jobs. Rounds end once no filled cell moves by more than
    ``tolerance`` times its column's observed range, or once the largest move
    no longer shrinks; the log says which. Observed cells never
    change, and a tree predicts means of observed values, so every filled
    cell lies within the column's observed range. Each round ends with a
    checkpoint in the shared checkpoint folder, which cuts the lineage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    stats = df.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns],
                   *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"gaps_{c}") for c in columns],
                   *[(F.max(c) - F.min(c)).alias(f"range_{c}") for c in columns]).first()
    todo = [c for c in columns if stats[f"gaps_{c}"] > 0]
    work = df.select(*[F.coalesce(F.col(c), F.lit(stats[f"mean_{c}"])).alias(c) if c in columns else F.col(c)
                       for c in df.columns],
                     *[F.col(c).isNull().alias(f"__miss_{c}") for c in todo]).checkpoint()

    def fit(c: str):
        others = [o for o in columns if o != c]
        assembled = VectorAssembler(inputCols=others, outputCol=f"__x_{c}").transform(work)
        forest = RandomForestRegressor(featuresCol=f"__x_{c}", labelCol=c, predictionCol=f"__pred_{c}",
                                       numTrees=1, bootstrap=False, subsamplingRate=1.0,
                                       featureSubsetStrategy="sqrt", maxDepth=max_depth, seed=seed)
        return c, others, forest.fit(assembled.where(~F.col(f"__miss_{c}")))

    largest = None
    while todo:
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            fitted = list(pool.map(fit, todo))
        scored = work
        for c, others, model in fitted:
            scored = model.transform(VectorAssembler(inputCols=others, outputCol=f"__x_{c}").transform(scored))
        moves = [F.when(F.col(f"__miss_{c}"), F.abs(F.col(f"__pred_{c}") - F.col(c))
                        / F.lit(stats[f"range_{c}"] or 1.0)) for c in todo]
        work = scored.select(*[F.when(F.col(f"__miss_{x}"), F.col(f"__pred_{x}")).otherwise(F.col(x)).alias(x)
                               if x in todo else F.col(x) for x in work.columns],
                             F.greatest(*moves, F.lit(0.0)).alias("__move")).checkpoint()
        before, largest = largest, work.agg(F.max("__move")).first()[0]
        work = work.drop("__move")
        if largest is None or largest <= tolerance or (before is not None and largest >= before):
            logging.getLogger(__name__).info("imputation ended: largest move %s after %s (settled at %s)", largest, before, tolerance)
            break
    return work.select(*df.columns)


def unfilled_features(raw: RawTables) -> DataFrame:
    """The features of all listed countries as delivered, gaps included."""
    return merged_features(co2_panel(raw.co2_wide, raw.name_aliases, raw.country_codes),
                           energy_totals(raw.energy_co2, raw.name_aliases, raw.country_codes))


def feature_table(raw: RawTables) -> DataFrame:
    """The imputed feature table: one row per modelled country and year."""
    merged = unfilled_features(raw)
    kept = sparse_countries(merged).where(~F.col("excluded")).select("country")
    rows = merged.join(kept, "country", "left_semi")
    return iterative_impute(rows, IMPUTED).select(*FEATURE_COLUMNS)


def modelled_countries(features: DataFrame, country_codes: DataFrame) -> DataFrame:
    return (features.select("country").distinct()
            .join(country_codes.select("country", "iso_code"), "country", "left")
            .select("iso_code", "country"))


# ---------------------------------------------------------------- tiers and series checks

def emission_share_tiers(co2_wide: DataFrame, aliases: DataFrame, country_codes: DataFrame,
                         first_year: int = FIRST_YEAR, last_year: int | None = None,
                         high: float = 2.0, low: float = 1.0) -> DataFrame:
    """Each listed country's share (%) of global CO2 since ``first_year`` and its tier.

    The global total is the World rows' CO2 over the same years, or the sum
    over listed countries when there is no World row. Shares are rounded to
    2 decimals, halves to even, before the tier cut (1.996 is tier 1).
    """
    df = co2_wide.where(F.col("year") >= first_year)
    if last_year is not None:
        df = df.where(F.col("year") <= last_year)
    df = names.canonicalize(df.select("country", "year", "co2"), "country", aliases, names.COUNTRY).distinct()
    countries = listed(df, "country", country_codes).where(F.col("co2").isNotNull())
    sums = countries.groupBy("country").agg(F.sum("co2").alias("emissions"))
    world = df.where((F.col("country") == WORLD) & F.col("co2").isNotNull()).select(
        F.lit(None).cast("string").alias("country"), F.col("co2").alias("emissions"), F.lit(True).alias("__world"))
    pooled = sums.select("country", "emissions", F.lit(False).alias("__world")).unionByName(world)
    total = pooled.agg(F.coalesce(F.sum(F.when(F.col("__world"), F.col("emissions"))),
                                  F.sum(F.when(~F.col("__world"), F.col("emissions")))).alias("__total"))
    # The total is one row: attached to every country with a broadcast join on a constant key.
    shares = sums.withColumn("__one", F.lit(1)).join(F.broadcast(total.withColumn("__one", F.lit(1))), "__one")
    share = round_half_even(F.lit(100.0) * F.try_divide(F.col("emissions"), F.col("__total")), 2)
    out = shares.select("country", "emissions", share.alias("share"))
    tier = F.when(F.col("share") >= high, 1).when(F.col("share") >= low, 2).otherwise(3)
    return out.select("country", "emissions", "share", tier.cast("int").alias("tier"))


def listed_co2(co2_wide: DataFrame, aliases: DataFrame, country_codes: DataFrame, value: str,
               first_year: int = FIRST_YEAR) -> DataFrame:
    """Non-null ``value`` per listed country and year from ``first_year``; the greater of two."""
    df = co2_wide.where((F.col("year") >= first_year) & F.col(value).isNotNull()).select("country", "year", value)
    df = listed(names.canonicalize(df, "country", aliases, names.COUNTRY), "country", country_codes)
    return df.groupBy("country", "year").agg(F.max(value).alias(value))


def series_gaps(values: DataFrame) -> DataFrame:
    """First and last year, years present and the missing years between, per country."""
    per = values.groupBy("country").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                                        F.count_distinct("year").cast("int").alias("years_present"),
                                        F.collect_set("year").alias("__years"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("__years")))
    return per.select("country", F.col("first_year").cast("int").alias("first_year"),
                      F.col("last_year").cast("int").alias("last_year"), "years_present",
                      missing.alias("missing_years"))


def training_windows(values: DataFrame, value: str, past: int = WINDOW, future: int = HORIZON) -> DataFrame:
    """Stride-one pairs of ``past`` values and the ``future`` values after them.

    A window is kept only when its years are consecutive, so a gap breaks
    windows across it. The frame covers one country's rows only.
    """
    span = past + future
    w = Window.partitionBy("country").orderBy("year").rowsBetween(0, span - 1)
    frames = values.select("country", "year",
                           F.collect_list(F.struct("year", F.col(value).alias("v"))).over(w).alias("__frame"))
    full = frames.where((F.size("__frame") == span)
                        & (F.element_at("__frame", -1)["year"] - F.col("year") == span - 1))
    return full.select("country", F.col("year").cast("int").alias("start_year"),
                       F.slice(F.col("__frame.v"), 1, past).alias("past"),
                       F.slice(F.col("__frame.v"), past + 1, future).alias("future"))


# ---------------------------------------------------------------- feature projection

PROJECTED_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType()),
])


def project_series(years: np.ndarray, values: np.ndarray, seed: int, last_year: int,
                   window: int = WINDOW, horizon: int = HORIZON, epochs: int = 100,
                   learning_rate: float = 0.01) -> np.ndarray:
    """The next ``horizon`` values of one yearly series.

    The network learns, on the series scaled to [0, 1], the change from the
    last value of each ten-year window to each of the next ten values, from
    every window of consecutive years. Without any full window, or if the
    ``window`` years up to ``last_year`` are not all there, the last value is
    repeated: an older window would give values for other years.
    """
    order = np.argsort(years)
    years, values = years[order], values[order].astype(float)
    keep = years <= last_year
    years, values = years[keep], values[keep]
    if len(values) == 0:
        return np.full(horizon, np.nan)
    naive = np.full(horizon, values[-1])
    if len(values) < window or years[-1] != last_year or years[-window] != last_year - window + 1:
        return naive
    lo, hi = values.min(), values.max()
    scale = (hi - lo) or 1.0
    z = (values - lo) / scale
    xs, ys = [], []
    for s in range(len(z) - window - horizon + 1):
        if years[s + window + horizon - 1] - years[s] == window + horizon - 1:
            xs.append(z[s:s + window])
            ys.append(z[s + window:s + window + horizon] - z[s + window - 1])
    if not xs:
        return naive
    x, y = np.array(xs), np.array(ys)
    fit = mlp.fit_mae(x, y, PROJECTION_SIZES, "relu", np.random.default_rng(seed), epochs=epochs,
                      learning_rate=learning_rate, batch_size=128, patience=15, min_delta=0.001)
    last = z[-window:]
    step = mlp.predict(fit.params, PROJECTION_SIZES, last[None, :], "relu")[0]
    out = (last[-1] + step) * scale + lo
    return out if np.all(np.isfinite(out)) else naive


def _projector(last_year: int, horizon: int, epochs: int, learning_rate: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        country, feature = pdf["country"].iloc[0], pdf["feature"].iloc[0]
        out = project_series(pdf["year"].to_numpy(), pdf["value"].to_numpy(), mlp.stable_seed(country, feature),
                             last_year, horizon=horizon, epochs=epochs, learning_rate=learning_rate)
        return pd.DataFrame({"country": country, "feature": feature,
                             "year": np.arange(last_year + 1, last_year + 1 + horizon, dtype="int32"),
                             "value": out})
    return run


def entity_partitions(spark: SparkSession) -> int:
    """Partitions for per-entity model fitting: enough to keep every core busy."""
    return max(2 * spark.sparkContext.defaultParallelism, 8)


def project_features(features: DataFrame, last_year: int = LAST_HISTORY_YEAR, horizon: int = HORIZON,
                     epochs: int = 100, learning_rate: float = 0.01) -> DataFrame:
    """Projected features for ``last_year + 1 .. last_year + horizon``, per country.

    The four features are unpivoted to one long table, one group per
    (country, feature); the groups are hash-partitioned explicitly so the
    adaptive planner does not merge the CPU-heavy groups into few tasks.
    """
    history = features.where(F.col("year") <= last_year)
    long = history.select("country", "year", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])))
    spark = features.sparkSession
    projected = (long.repartition(entity_partitions(spark), "country", "feature")
                 .groupBy("country", "feature")
                 .applyInPandas(_projector(last_year, horizon, epochs, learning_rate), PROJECTED_SCHEMA))
    wide = projected.groupBy("country", "year").pivot("feature", FEATURES).agg(F.first("value"))
    return wide.select("country", "year", *FEATURES)


# ---------------------------------------------------------------- per-country emission models

MODEL_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("tier", T.IntegerType()),
    T.StructField("best_epoch", T.IntegerType()), T.StructField("val_loss", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def with_tiers(rows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Rows with their country's tier; countries without a share are tier 3."""
    return (rows.join(tiers.select("country", "tier"), "country", "left")
            .withColumn("tier", F.coalesce(F.col("tier"), F.lit(3)).cast("int")))


def tier_stats(rows: DataFrame) -> DataFrame:
    """Min and max of the features and the label per tier (a zero range counts as 1)."""
    aggs = []
    for c in FEATURES + [LABEL]:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    stats = rows.groupBy("tier").agg(*aggs)
    return stats.select("tier", *[x for c in FEATURES + [LABEL] for x in (
        F.col(f"lo_{c}"),
        F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.lit(1.0))
        .otherwise(F.col(f"hi_{c}") - F.col(f"lo_{c}")).alias(f"range_{c}"))])


def scale(rows: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Min-max scale ``columns`` with their tier's statistics (no clipping).

    The statistics table holds one row per tier (three rows), so it is
    broadcast.
    """
    joined = rows.join(F.broadcast(stats), "tier")
    scaled = {c: ((F.col(c) - F.col(f"lo_{c}")) / F.col(f"range_{c}")) for c in columns}
    return joined.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in rows.columns],
                         F.col(f"lo_{LABEL}").alias("__label_lo"), F.col(f"range_{LABEL}").alias("__label_range"))


def holdout_flags(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Marks a random hold-out of ceil(n * f) rows per country, seeded by country.

    The order is a hash of (country, year, seed), so the same rows are held
    out wherever and however often it is computed. The window covers one
    country's years.
    """
    frac = F.when(F.col("tier") == 1, F.lit(HOLDOUT_TIER1)).otherwise(F.lit(HOLDOUT_OTHER))
    per = Window.partitionBy("country")
    ranked = Window.partitionBy("country").orderBy(F.xxhash64("country", "year", F.lit(seed)), "year")
    n_test = F.ceil(F.count(F.lit(1)).over(per) * frac)
    return rows.select("*", n_test.cast("int").alias("n_test"),
                       (F.row_number().over(ranked) <= n_test).alias("is_test"))


def fit_country(pdf: pd.DataFrame, epochs: int = 100, learning_rate: float = 0.1) -> pd.DataFrame:
    """Fit one country's emission network; keep the epoch with the least hold-out loss."""
    country = pdf["country"].iloc[0]
    pdf = pdf.sort_values("year")
    x, y = pdf[FEATURES].to_numpy(float), pdf[[LABEL]].to_numpy(float)
    test = pdf["is_test"].to_numpy(bool)
    train = ~test if (~test).any() else test
    rng = np.random.default_rng(mlp.stable_seed(country))
    fit = mlp.fit_mae(x[train], y[train], MODEL_SIZES, "tanh", rng, epochs=epochs, learning_rate=learning_rate,
                      batch_size=32, bias_range=0.5, x_val=x[test], y_val=y[test])
    return pd.DataFrame({"country": [country], "tier": [int(pdf["tier"].iloc[0])],
                         "best_epoch": [int(fit.best_epoch)], "val_loss": [float(fit.loss)],
                         "weights": [fit.params.astype(float).tolist()]})


def model_rows(features: DataFrame, tiers: DataFrame, last_year: int = LAST_HISTORY_YEAR) -> DataFrame:
    """History rows with tier, scaled features and label, and the hold-out flag."""
    rows = with_tiers(features.where(F.col("year") <= last_year), tiers)
    return holdout_flags(scale(rows, tier_stats(rows), FEATURES + [LABEL]))


def fit_entity_models(scaled_rows: DataFrame, epochs: int = 100, learning_rate: float = 0.1) -> DataFrame:
    """One fitted network per country, as a table of weights."""
    spark = scaled_rows.sparkSession
    cols = ["country", "year", "tier", "is_test", *FEATURES, LABEL]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_country(pdf, epochs, learning_rate)

    return (scaled_rows.select(*cols).repartition(entity_partitions(spark), "country")
            .groupBy("country").applyInPandas(run, MODEL_SCHEMA))


def network_output(weights: Column, inputs: list[Column], sizes: list[int] = MODEL_SIZES,
                   hidden: str = "tanh") -> Column:
    """The network's output as a column expression over a weights array column.

    Scoring stays in the JVM: a handful of multiply-adds and ``tanh`` per row
    inside whole-stage code generation.
    """
    acts, at = inputs, 0
    for layer, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        outs = []
        for j in range(b):
            z = weights[at + a * b + j]
            for i in range(a):
                z = z + acts[i] * weights[at + i * b + j]
            outs.append(F.tanh(z) if layer < len(sizes) - 2 and hidden == "tanh" else z)
        at += a * b + b
        acts = outs
    return acts[0]


def score(scaled_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Scaled prediction per row and its value in tonnes, with each country's stored model."""
    joined = scaled_rows.join(models.select("country", "weights"), "country")
    pred = network_output(F.col("weights"), [F.col(c) for c in FEATURES])
    return joined.select("*", pred.alias("prediction"),
                         (pred * F.col("__label_range") + F.col("__label_lo")).alias("prediction_tonnes"))


def emissions_forecast(features: DataFrame, projected: DataFrame, models: DataFrame,
                       tiers: DataFrame, last_year: int = LAST_HISTORY_YEAR) -> DataFrame:
    """Forecast emissions (tonnes) from projected features and stored models."""
    history = with_tiers(features.where(F.col("year") <= last_year), tiers)
    stats = tier_stats(history)
    rows = with_tiers(projected, tiers).withColumn(LABEL, F.lit(None).cast("double"))
    scored = score(scale(rows, stats, FEATURES), models)
    return scored.select("country", F.col("year").cast("int").alias("year"),
                         F.col("prediction_tonnes").alias("co2emissions"))


def error_metrics(df: DataFrame, group: list[str], actual: str, predicted: str, order: str) -> DataFrame:
    """MAE, MSE, RMSE, MAPE and MASE per group.

    MASE divides MAE by the mean absolute change between successive actuals
    in ``order``; it is null with fewer than two actuals or no change.
    """
    w = Window.partitionBy(*group).orderBy(order)
    err = F.col(actual) - F.col(predicted)
    step = F.abs(F.col(actual) - F.lag(actual).over(w))
    rows = df.select(*group, err.alias("__err"), F.col(actual).alias("__y"), step.alias("__step"))
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("__err")).alias("mae"), F.avg(F.col("__err") * F.col("__err")).alias("mse"),
        (F.lit(100.0) * F.avg(F.abs("__err") / F.greatest(F.abs("__y"), F.lit(1e-7)))).alias("mape"),
        F.avg("__step").alias("__scale"), F.count("__step").alias("__steps"))
    return agg.select(*group, "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape",
                      F.when(F.col("__steps") >= 1, F.try_divide(F.col("mae"), F.col("__scale"))).alias("mase"))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Hold-out errors per country on scaled values."""
    test = scored.where("is_test")
    m = error_metrics(test, ["country"], LABEL, "prediction", "year")
    meta = test.groupBy("country").agg(F.first("tier").alias("tier"), F.first("n_test").alias("n_test"))
    return m.join(meta, "country").select("country", F.col("tier").cast("int"), F.col("n_test").cast("int"),
                                          "mae", "mse", "rmse", "mape", "mase")


def naive_forecast_errors(values: DataFrame, base_year: int = 2010, last_year: int = LAST_HISTORY_YEAR) -> DataFrame:
    """Errors of repeating the ``base_year`` value over the following years."""
    base = values.where(F.col("year") == base_year).select("country", F.col("co2").alias("__base"))
    actual = values.where((F.col("year") > base_year) & (F.col("year") <= last_year))
    rows = actual.join(base, "country").where(F.col("__base").isNotNull())
    m = error_metrics(rows, ["country"], "co2", "__base", "year")
    return m.select("country", F.col("n").cast("int").alias("n"), "mae", "mse", "rmse", "mape", "mase")


def history_with_forecast(features: DataFrame, forecast: DataFrame, last_year: int = LAST_HISTORY_YEAR) -> DataFrame:
    """Actual history, then the forecast starting from the last actual (the anchor)."""
    history = features.where(F.col("year") <= last_year).select("country", "year", LABEL)
    modelled = forecast.select("country").distinct()
    history = history.join(modelled, "country", "left_semi")
    anchor = history.groupBy("country").agg(F.max("year").alias("year"), F.max_by(LABEL, "year").alias(LABEL))
    return (history.select("country", "year", F.lit("actual").alias("kind"), LABEL)
            .unionByName(anchor.select("country", "year", F.lit("forecast").alias("kind"), LABEL))
            .unionByName(forecast.select("country", "year", F.lit("forecast").alias("kind"), LABEL)))


# ---------------------------------------------------------------- the recipe

class Recipe:
    """The forecasting recipe over one data folder, with history up to ``last_year``."""

    def __init__(self, spark: SparkSession, data_dir: str, last_year: int = LAST_HISTORY_YEAR,
                 tier_last_year: int | None = None):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.last_year = last_year
        # Tiers use every year from 1980 unless a backtest cuts them at its split.
        self.tier_last_year = tier_last_year
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def features(self) -> DataFrame:
        """The imputed feature table, checkpointed once per recipe."""
        return self._memo("features", lambda: feature_table(self.raw).checkpoint())

    def tiers(self) -> DataFrame:
        return self._memo("tiers", lambda: emission_share_tiers(
            self.raw.co2_wide, self.raw.name_aliases, self.raw.country_codes, last_year=self.tier_last_year))

    def model_rows(self) -> DataFrame:
        return self._memo("rows", lambda: model_rows(self.features(), self.tiers(), self.last_year).checkpoint())

    def models(self) -> DataFrame:
        return self._memo("models", lambda: fit_entity_models(self.model_rows()).checkpoint())

    def projected(self) -> DataFrame:
        return self._memo("projected", lambda: project_features(self.features(), self.last_year).checkpoint())

    def forecast(self) -> DataFrame:
        return self._memo("forecast", lambda: emissions_forecast(
            self.features(), self.projected(), self.models(), self.tiers(), self.last_year))


def time_split_backtest(spark: SparkSession, data_dir: str, split_year: int = 2010,
                        horizon: int = HORIZON) -> DataFrame:
    """Refit the recipe on history up to ``split_year`` and score the next ``horizon`` years."""
    recipe = Recipe(spark, data_dir, last_year=split_year, tier_last_year=split_year)
    return backtest_errors(recipe, recipe.forecast(), horizon)


def backtest_errors(recipe: Recipe, forecast: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Errors (tonnes) of ``forecast`` in the years after the recipe's history, beside repeating the last value."""
    split_year = recipe.last_year
    actual = recipe.features().where((F.col("year") > split_year) & (F.col("year") <= split_year + horizon))
    actual = actual.select("country", "year", F.col(LABEL).alias("__actual"))
    base = recipe.features().where(F.col("year") == split_year).select("country", F.col(LABEL).alias("__base"))
    rows = actual.join(forecast.select("country", "year", F.col(LABEL).alias("__pred")),
                       ["country", "year"]).join(base, "country", "left")
    per = rows.groupBy("country").agg(
        F.avg(F.abs(F.col("__actual") - F.col("__pred"))).alias("mae"),
        F.sqrt(F.avg((F.col("__actual") - F.col("__pred")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("__actual") - F.col("__base"))).alias("naive_mae"))
    return per.select("country", "mae", "rmse", "naive_mae",
                      (F.lit(1.0) - F.try_divide(F.col("mae"), F.col("naive_mae"))).alias("skill"))


# ---------------------------------------------------------------- jobs

def run_sparse_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return sparse_countries(unfilled_features(raw))


def run_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and the modelled countries with their ISO codes."""
    recipe = Recipe(spark, data_dir)
    store = TableStore.for_session(spark)
    stored = store.write_parquet(recipe.features(), "feature_table")
    store.write_parquet(modelled_countries(stored, recipe.raw.country_codes), "modelled_countries")
    return stored


def run_emission_share_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return emission_share_tiers(raw.co2_wide, raw.name_aliases, raw.country_codes)


def run_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    values = listed_co2(raw.co2_wide, raw.name_aliases, raw.country_codes, "co2_per_capita")
    return training_windows(values, "co2_per_capita")


def run_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return series_gaps(listed_co2(raw.co2_wide, raw.name_aliases, raw.country_codes, "co2"))


def run_project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_session(spark)
    return store.write_parquet(Recipe(spark, data_dir).projected(), "projected_features")


def run_fit_entity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model table; the returned rows are read back from it."""
    store = TableStore.for_session(spark)
    return store.write_parquet(Recipe(spark, data_dir).models(), "emission_models")


def run_emissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and reload the models, then write the forecast table."""
    recipe = Recipe(spark, data_dir)
    store = TableStore.for_session(spark)
    recipe._cache["models"] = store.write_parquet(recipe.models(), "emission_models")
    return store.write_parquet(recipe.forecast(), "emissions_forecast")


def run_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = Recipe(spark, data_dir)
    return holdout_metrics(score(recipe.model_rows(), recipe.models()))


def run_naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return naive_forecast_errors(listed_co2(raw.co2_wide, raw.name_aliases, raw.country_codes, "co2"))


def run_history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = Recipe(spark, data_dir)
    return history_with_forecast(recipe.features(), recipe.forecast())


def run_time_split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split_backtest(spark, data_dir)

