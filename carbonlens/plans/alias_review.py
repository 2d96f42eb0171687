"""Proposals for country spellings that no alias covers yet.

Spellings are compared in a simplified form. Two forms at most two edits apart
become equal when at most two characters are deleted from each, so an equality
join on the shortened forms finds every candidate, and only candidates are measured.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from carbonlens.functions import names
from carbonlens.plans.quality import NAME_COLUMNS, unmatched_names
from carbonlens.plans.warehouse import REGIONS
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import RawTables

MOST_EDITS = 2


@F.pandas_udf(StringType())
def without_accents(values: pd.Series) -> pd.Series:
    """Lower case, without the combining marks that canonical decomposition sets apart."""
    plain = lambda v: "".join(c for c in unicodedata.normalize("NFD", v.lower()) if not unicodedata.combining(c))
    return values.map(plain, na_action="ignore")


def simplified(name: Column) -> Column:
    """``name`` without case, accents, outer spaces, a leading "the " and a trailing " (former)"."""
    return F.regexp_replace(F.regexp_replace(F.trim(without_accents(name)), "^the ", ""), r" \(former\)$", "")


def shortened(form: str) -> Column:
    """The column ``form`` and all that is left of it when one or two characters are deleted."""
    one_less = "transform(sequence(1, greatest(length({0}), 1)), i -> concat(substr({0}, 1, i - 1), substr({0}, i + 1)))"
    once = one_less.format(form)
    twice = f"flatten(transform({once}, s -> {one_less.format('s')}))"
    return F.expr(f"array_distinct(concat(array({form}), {once}, {twice}))")


def alias_suggestions(unmatched: DataFrame, country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """The listed country nearest to each unmatched name, if one is clearly nearest.

    ``unmatched`` has ``name`` and ``rows``. ``distance`` counts the characters to
    insert, delete or replace between the simplified forms. ``country`` and
    ``distance`` are null where no country lies within two edits, or where two
    countries are equally near. Names of regions are left out.
    """
    named = names.canonicalize(unmatched, "name", aliases, names.COUNTRY_OR_REGION, output="__canonical")
    wanted = (named.where(~F.col("__canonical").isin(REGIONS)).groupBy("name").agg(F.sum("rows").alias("rows"))
              .withColumn("form", simplified(F.col("name"))))
    known = country_codes.select("country", F.col("country").alias("spelling")).union(
        aliases.where(F.col("domain") == "country").select("canonical", "alias"))
    known = known.select("country", simplified(F.col("spelling")).alias("known_form")).distinct()
    # A form longer than every known one by more than two characters has no match and needs no shortened forms.
    longest = known.agg(F.max(F.length("known_form")).alias("longest"))
    near = wanted.join(F.broadcast(longest), F.length("form") <= F.col("longest") + MOST_EDITS)
    keys = known.select("country", "known_form", F.explode(shortened("known_form")).alias("key"))
    pairs = near.select("name", "form", F.explode(shortened("form")).alias("key")).join(keys, "key").select("name", "form", "country", "known_form").distinct()
    distances = pairs.groupBy("name", "country").agg(F.min(F.levenshtein("form", "known_form")).alias("distance")).where(F.col("distance") <= MOST_EDITS)
    best = distances.groupBy("name").agg(F.min(F.struct("distance", "country")).alias("best"), F.collect_list("distance").alias("all"))
    clear = best.where(F.size(F.filter("all", lambda d: d == F.col("best.distance"))) == 1)
    return wanted.join(clear, "name", "left").select("name", "best.country", "best.distance", "rows")


def run_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the proposals to a review table; the alias table stays as it is."""
    raw = RawTables(spark, data_dir)
    unmatched = unmatched_names({t: getattr(raw, t) for t, _ in NAME_COLUMNS}, raw.country_codes, raw.name_aliases)
    return TableStore.for_session(spark).write_parquet(alias_suggestions(unmatched, raw.country_codes, raw.name_aliases), "alias_review")
