"""Roll-ups of zone tags per report label.

All roll-ups are plain aggregations with partial (map-side) aggregation, and their state is
bounded by the number of distinct zones, which does not grow with the data: a label carrying a
third of all rows still produces one short list per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sorted_join(col, sep: str) -> Column:
    """Aggregate: distinct non-null values, sorted ascending, joined by ``sep``; null when none."""
    vals = F.array_sort(F.collect_set(col))
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def ids_with_placeholder(col, sep: str = "; ") -> Column:
    """Aggregate for numeric ids where 0 stands for "no match": distinct ids sorted as numbers,
    joined by ``sep``; null when the only value is the placeholder 0."""
    vals = F.array_sort(F.collect_set(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0)).cast("long")))
    text = F.array_join(F.transform(vals, lambda v: v.cast("string")), sep)
    return F.when((F.size(vals) == 1) & (vals[0] == 0), F.lit(None).cast("string")).when(F.size(vals) > 0, text)


def repeated_sorted_join(df: DataFrame, key: str, value: str, sep: str, out: str,
                         count_out: str | None = None, weight: str | None = None) -> DataFrame:
    """Per key, all values (repeats kept) sorted ascending and joined by ``sep``; a row counts
    ``weight`` times when given.

    Values are first counted per (key, value), so a key's state is its distinct values and
    their counts rather than every repeated row.
    """
    w = F.col(weight) if weight else F.lit(1)
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum(w).alias("_n"))
    agg = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vs"),
        F.sum("_n").alias("_total"))
    text = F.array_join(F.flatten(F.transform("_vs", lambda s: F.array_repeat(s["v"], s["n"].cast("int")))), sep)
    cols = [F.col(key), text.alias(out)]
    if count_out:
        cols.append(F.col("_total").cast("long").alias(count_out))
    return agg.select(*cols)


def first_per_key(df: DataFrame, key: str, order: str, cols: list[str] | None = None) -> DataFrame:
    """The row with the lowest ``order`` value per key, as one aggregation (min_by), so a hot
    key keeps one candidate row of state instead of being sorted in a single task. Null keys
    form one group."""
    cols = cols or [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_r"))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in cols])
