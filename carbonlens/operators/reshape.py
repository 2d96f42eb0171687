"""Reshaping: wide-to-long unpivot, dense ids, rankings, calendar grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.names import quote


def unpivot_groups(df: DataFrame, ids: Sequence[str], groups: Sequence[tuple[str, Sequence[str | None]]],
                   measure_names: Sequence[str], label: str = "source") -> DataFrame:
    """Wide to long in one pass: each input row gives one row per group.

    ``groups`` pairs a label value with the wide columns of each measure
    (``None`` for a measure the group lacks, which becomes 0.0). The rows are
    generated with ``inline`` over an array of structs, so the table is
    scanned once, not once per group.
    """
    structs = []
    for value, cols in groups:
        fields = [f"'{label}', '{value}'"]
        for name, c in zip(measure_names, cols):
            fields.append(f"'{name}', CAST({quote(c) if c else '0D'} AS DOUBLE)")
        structs.append(f"named_struct({', '.join(fields)})")
    return df.selectExpr(*[quote(c) for c in ids], f"inline(array({', '.join(structs)}))")


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int = 0) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order``.

    The input is a dimension: one row per member, already distinct. The
    numbering is a single ordered window, so it belongs on dimension-sized
    input only, never on facts.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.select((F.row_number().over(w) - 1 + F.lit(start)).cast("int").alias(id_col), *df.columns)


def rank_desc(value: Column, partition_by: Sequence[str] = ()) -> Column:
    """1 plus the number of rows (in the partition) with a larger value.

    Ties share a rank; a null value gets a null rank. Nulls sort last when
    descending, so they never push a non-null value down.
    """
    w = Window.partitionBy(*partition_by).orderBy(value.desc_nulls_last())
    return F.when(value.isNotNull(), F.rank().over(w)).cast("int")

