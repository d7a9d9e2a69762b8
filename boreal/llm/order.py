"""Running totals over ordered groups of any size, such as each row's place in its group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boreal.session import cut_lineage


def group_key(value: Column, nulls_last: bool = False) -> Column:
    """``value`` as text that is never null and sorts by UTF-8 bytes, nulls first or last."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(">" if nulls_last else ""))


def running_totals(rows: DataFrame, order: list, value: str | None = None,
                   about: Callable[[DataFrame], DataFrame] = lambda groups: groups) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` (by default the number) of the earlier rows
    of the same ``group``, and ``total``, that of the whole group.

    Rows are dealt by ranges of group and order, so a group with most of the rows spreads over many
    tasks; each range then only needs the sums of the ranges before it. ``about`` may add columns
    to the table of groups (``group``, ``total``), which come out beside the totals."""
    size = F.col(value) if value else F.lit(1).cast("long")
    # written first, as dealing by range reads its input twice
    spread = cut_lineage(cut_lineage(rows).repartitionByRange("group", *order).withColumn("part", F.spark_partition_id()))
    sums = cut_lineage(spread.groupBy("group", "part").agg(F.sum(size).alias("here")))
    earlier = sums.select("group", "part", (F.sum("here").over(Window.partitionBy("group").orderBy("part")) - F.col("here")).alias("earlier"))
    groups = about(sums.groupBy("group").agg(F.sum("here").alias("total")))
    inside = Window.partitionBy("group", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return spread.join(earlier.join(groups, "group"), ["group", "part"]).withColumn(
        "before", F.col("earlier") + F.coalesce(F.sum(size).over(inside), F.lit(0))).drop("part", "earlier")
