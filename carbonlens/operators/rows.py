"""Row-selection operators: keep one row per key, repeat removal, null fill.

Per-key selection is written as an aggregate (``min``/``max`` of a struct
that starts with the ordering columns) rather than as a ``row_number``
window. An aggregate is combined map-side before the shuffle, so a key that
holds a third of all rows still leaves each map task as one row; a window
would pull every row of that key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions.names import quote


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], use_max: bool) -> DataFrame:
    keys = list(keys)
    columns = df.columns
    payload = [c for c in columns if c not in keys]
    fields = [f"{o} AS __o{i}" for i, o in enumerate(order)] + [f"{quote(c)} AS {quote(c)}" for c in payload]
    agg = f"{'max' if use_max else 'min'}(struct({', '.join(fields)})) AS __row"
    picked = df.groupBy(*keys).agg(F.expr(agg))
    return picked.selectExpr(*[quote(c) if c in keys else f"__row.{quote(c)} AS {quote(c)}" for c in columns])


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple (nulls first).

    ``order`` holds column names or SQL expressions.
    """
    return _pick(df, keys, order, use_max=False)


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls count as least)."""
    return _pick(df, keys, order, use_max=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats (nulls equal); partial aggregation before the shuffle."""
    return df.distinct()


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with 0 in the numeric columns (all of them by default)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    fields = df.schema.fields
    cols = set(columns) if columns is not None else {f.name for f in fields if isinstance(f.dataType, numeric)}
    return df.selectExpr(*[
        f"coalesce({quote(f.name)}, CAST(0 AS {f.dataType.simpleString()})) AS {quote(f.name)}"
        if f.name in cols else quote(f.name) for f in fields])


def fill_doubles(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in every double column."""
    return fill_zero(df, [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)])
