"""Small building blocks: top-1 per group and numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.sinks import materialize


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    carry: Sequence[str]) -> DataFrame:
    """Keep, per group of ``keys``, the values of ``carry`` from the first row by ``order``.

    ``order`` lists ascending sort keys (nulls first); negate or rank a column to
    sort it descending.  The pick is a ``min`` over a struct, an aggregate with a map-side
    partial step: a hot key is reduced to one row in every task before the shuffle,
    where a window would gather and sort all its rows in one task.
    """
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    picked = F.min(F.struct(*sort_fields, *[F.col(c).alias(c) for c in carry])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carry])


def desc_nulls_last(col: Column) -> list[Column]:
    """Ascending struct keys equivalent to sorting ``col`` descending with nulls last."""
    return [col.isNull(), -col.cast("long")]


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... (bigint) within each ``group`` by ``order``, without one task per group.

    Rows are range-partitioned by (group, order), so a large group spans several
    ordered partitions, and are stored once together with their partition's number.
    Both the numbering within a partition and the offsets between partitions read
    that stored copy: a second range shuffle would sample other bounds, and the two
    would disagree.  Rows that tie on ``order`` are numbered in any order.  Keep
    ``df`` cheap to compute or materialized, since choosing the bounds samples it.
    """
    keyed = df.withColumn("_key", F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)]))
    ranged = materialize(keyed.repartitionByRange(group, "_key").withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_pid").orderBy("_key")))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_pid").alias("_part"),
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    same_part = local[group].eqNullSafe(offsets["_group"]) & (local["_pid"] == offsets["_part"])
    return (local.join(offsets, same_part)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_key", "_pid", "_local", "_group", "_part", "_offset"))
