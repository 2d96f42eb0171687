"""What the emission forecasts are worth: where their errors come from, whom they help, and what they say of 2030."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carbonlens.functions.numeric import pct_change, ratio
from carbonlens.operators.reshape import rank_desc
from carbonlens.plans.forecast import FEATURES, LABEL, Recipe, backtest_errors, emissions_forecast, unfilled_features, with_tiers

SPLIT_YEAR, OUTLOOK_YEAR = 2010, 2030


def split_recipe(spark: SparkSession, data_dir: str) -> Recipe:
    """The recipe with everything, tiers included, fitted on the years up to the split."""
    return Recipe(spark, data_dir, last_year=SPLIT_YEAR, tier_last_year=SPLIT_YEAR)


def forecast_error_sources(recipe: Recipe) -> DataFrame:
    """Errors of the same stored models on projected and on real features of the years after the split.

    ``weak_part`` is the model where even real features do worse than repeating
    the last value; otherwise the projection where only projected ones do.
    """
    later = recipe.features().where(F.col("year") > recipe.last_year).select("country", "year", *FEATURES)
    with_real = emissions_forecast(recipe.features(), later, recipe.models(), recipe.tiers(), recipe.last_year)
    real = backtest_errors(recipe, with_real).select("country", F.col("mae").alias("mae_actual"))
    both = backtest_errors(recipe, recipe.forecast()).withColumnRenamed("mae", "mae_projected").join(real, "country")
    weak = (F.when(F.col("mae_actual") > F.col("naive_mae"), F.lit("model"))
            .when(F.col("mae_projected") > F.col("naive_mae"), F.lit("projection")))
    return both.select("country", "mae_projected", "mae_actual", "naive_mae", weak.alias("weak_part"))


def skill_by_tier(errors: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier: how many countries the models help, and their skill against repeating the last value."""
    per = with_tiers(errors, tiers).groupBy("tier").agg(
        F.count("*").alias("countries"), F.count_if(F.col("mae") < F.col("naive_mae")).alias("helped"),
        F.avg("mae").alias("mae"), F.avg("naive_mae").alias("naive_mae"), F.median("skill").alias("median_skill"))
    skill = F.lit(1.0) - F.try_divide(F.col("mae"), F.col("naive_mae"))
    return per.withColumn("skill", skill).select(
        "tier", "countries", "helped", "mae", "naive_mae", "skill", "median_skill", (F.col("skill") > 0).alias("models_help"))


def outlook(features: DataFrame, projected: DataFrame, forecast: DataFrame, last_year: int) -> DataFrame:
    """Each modelled country's emissions (tonnes) and energy use (TWh) in 2030 beside its last actual year."""
    base = features.where(F.col("year") <= last_year).groupBy("country").agg(
        F.max("year").alias("base_year"), F.max_by(LABEL, "year").alias("co2_base"), F.max_by("energyConsumption", "year").alias("energy_base"))
    of_year = lambda df, column, name: df.where(F.col("year") == OUTLOOK_YEAR).select("country", F.col(column).alias(name))
    rows = of_year(forecast, LABEL, "co2_2030").join(base, "country").join(of_year(projected, "energyConsumption", "energy_2030"), "country")
    total = F.broadcast(rows.agg(F.sum("co2_2030").alias("total")))  # one row
    return rows.crossJoin(total).select(
        "country", "base_year", "co2_base", "co2_2030", pct_change(F.col("co2_2030"), F.col("co2_base")).alias("co2_change_pct"),
        "energy_base", "energy_2030", pct_change(F.col("energy_2030"), F.col("energy_base")).alias("energy_change_pct"),
        ratio(F.lit(100.0) * F.col("co2_2030"), F.col("total")).alias("share_2030"), rank_desc(F.col("co2_2030")).alias("rank"))


def emission_intensity(features: DataFrame, merged: DataFrame) -> DataFrame:
    """Kilograms of CO2 per dollar of GDP, ranked within each year, largest first.

    ``merged`` has the features before imputation; ``imputed`` marks rows whose
    emissions or GDP were missing there.
    """
    gaps = merged.select("country", "year", (F.col(LABEL).isNull() | F.col("gdp").isNull()).alias("imputed"))
    rows = features.join(gaps, ["country", "year"]).withColumn("kg_per_dollar", ratio(F.lit(1000.0) * F.col(LABEL), F.col("gdp")))
    return rows.select("country", "year", LABEL, "gdp", "kg_per_dollar", rank_desc(F.col("kg_per_dollar"), ["year"]).alias("rank"), "imputed")


def run_emission_intensity_of_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = Recipe(spark, data_dir)
    return emission_intensity(recipe.features(), unfilled_features(recipe.raw))


def run_forecast_error_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_error_sources(split_recipe(spark, data_dir))


def run_forecast_vs_naive_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = split_recipe(spark, data_dir)
    return skill_by_tier(backtest_errors(recipe, recipe.forecast()), recipe.tiers())


def run_outlook_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = Recipe(spark, data_dir)
    return outlook(recipe.features(), recipe.projected(), recipe.forecast(), recipe.last_year)
