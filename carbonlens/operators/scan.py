"""Ordered scans within groups that stay balanced when one group is huge.

A ``Window.partitionBy(key)`` puts every row of a key in one task. When a
key may hold a third of all rows, that task holds a third of the data. The
operators here range-partition on (key, order) instead, so a hot key is cut
into consecutive slices across many partitions; each slice is scanned
locally, and the carry-in for a slice (rows or the running value of the
earlier slices of the same key) comes from a small table with one row per
(key, partition) or, for running maxima, per partition. The partitioned data is checkpointed once, so both passes
see the same slices even if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.session import checkpoint_root


def _slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in [*keys, *order]])
    return ranged.withColumn("__slice", F.spark_partition_id())


def _join_carry(local: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = carry.select(*[F.col(k).alias(f"__ck_{k}") for k in keys], F.col("__slice").alias("__cslice"),
                           *[c for c in carry.columns if c not in (*keys, "__slice")])
    cond = [F.col(k).eqNullSafe(F.col(f"__ck_{k}")) for k in keys] + [F.col("__slice") == F.col("__cslice")]
    return local.join(renamed, cond, "left").drop(*[f"__ck_{k}" for k in keys], "__cslice")


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... per key in ``order`` (a skew-safe ``row_number``)."""
    keys, order = list(keys), list(order)
    local = _slices(df, keys, order, partitions)
    local = local.withColumn("__local", F.row_number().over(
        Window.partitionBy("__slice", *keys).orderBy(*order))).checkpoint()
    counts = local.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*keys, "__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    out = _join_carry(local, carry, keys)
    return out.select(*df.columns, (F.col("__before") + F.col("__local")).cast("int").alias(name))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                       name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the greatest ``value`` over the key's earlier rows in ``order``.

    Null for a key's first row. ``value`` may be a struct, compared field by
    field, so the result can carry a whole earlier row.
    """
    keys, order = list(keys), list(order)
    within = Window.partitionBy("__slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Dealt out by hand, as the window would shuffle its values beside the columns that they are made of.
    dealt = _slices(df, keys, order, partitions).repartition("__slice", *keys)
    local = dealt.withColumn("__local", F.max(value).over(within)).checkpoint()
    # Keys ascend from slice to slice, so only the first key of a slice can have earlier rows
    # elsewhere, and it is then the greatest key of the slices before: one row per slice tells all.
    tops = local.groupBy("__slice").agg(F.max(F.struct(F.struct(*keys).alias("key"), value.alias("value"))).alias("__top"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select("__slice", F.max("__top").over(earlier).alias("__carry"))
    same_key = F.struct(*keys).eqNullSafe(F.col("__carry.key"))
    best = F.greatest("__local", F.when(same_key, F.col("__carry.value")))
    return local.join(F.broadcast(carry), "__slice").select(*df.columns, best.alias(name))
