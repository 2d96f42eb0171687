"""Name canonicalisation: whole-cell, exact alias mapping.

Alias tables grow with the number of countries, so they are joined, not
collected: the optimizer (with AQE) broadcasts them only while their measured
size is under the broadcast threshold and falls back to a shuffle join beyond
it. An alias is unique in the alias table, so a left join never multiplies
rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTRY = ("country",)
COUNTRY_OR_REGION = ("country", "region")
SOURCE = ("source",)


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_table(aliases: DataFrame, domains: Iterable[str]) -> DataFrame:
    """Alias to canonical pairs of the given domains."""
    listed = ", ".join("'" + d.replace("'", "''") + "'" for d in domains)
    return aliases.where(f"domain IN ({listed})").selectExpr("alias AS __alias_key", "canonical AS __alias_value")


def canonicalize(df: DataFrame, column: str, aliases: DataFrame, domains: Iterable[str],
                 output: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical name where it equals an alias exactly.

    Unmapped values (and nulls) are kept as they are. With ``output`` the
    canonical name goes to a new column and ``column`` is kept.
    """
    pairs = alias_table(aliases, domains)
    joined = df.join(pairs, F.expr(f"{quote(column)} = __alias_key"), "left")
    mapped = F.expr(f"coalesce(__alias_value, {quote(column)})")
    return joined.withColumn(output or column, mapped).drop("__alias_key", "__alias_value")


def snake_case(name: str) -> str:
    """One column naming convention: lower snake case.

    An underscore goes between a lower-case letter or digit and a following
    capital, the name is lower-cased, every run of characters other than a-z
    and 0-9 becomes one underscore, and outer underscores are removed.
    """
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    s = re.sub(r"[^a-z0-9]+", "_", s)
    return s.strip("_")


def snake_case_column(c: Column) -> Column:
    """``snake_case`` as a column expression, for names held in a table."""
    s = F.lower(F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2"))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
