"""The nearest shape of another layer, however far it is.

First every shape gets an upper bound: the distance from one of its corners to a corner of some target
near by. Grids whose cells double in size from level to level find such a target by equality joins, the
first level with one in the same or a neighbouring cell being as fine as the targets are dense. Then one
join within each shape's own bound gives the candidates for the exact distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import spatial as SP
from .tiles import boxes


def _levels(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n)))


def _corners(df: DataFrame, key: str, geom: str) -> DataFrame:
    """``boxes`` with the first corner of each shape."""
    first = df.where(F.col(geom)["coords"].isNotNull()).select(
        F.col(key).alias("key"), F.col(geom)["coords"][0][0][0][0].alias("x"), F.col(geom)["coords"][0][0][0][1].alias("y"))
    return boxes(df, key, geom).join(first, "key")


def upper_bounds(left: DataFrame, right: DataFrame, levels: int, cell: float) -> DataFrame:
    """``left`` (from ``_corners``) with ``bound``, which the distance to the nearest of ``right`` can't exceed."""
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    near = right.select("x", "y", _levels(levels).alias("level")).select(
        "level", "x", "y", F.explode(F.transform(around, lambda d: F.floor(F.col("x") / size) + d)).alias("cx"),
        F.transform(around, lambda d: F.floor(F.col("y") / size) + d).alias("cys")).withColumn("cy", F.explode("cys"))
    one = near.groupBy("level", "cx", "cy").agg(F.min(F.struct("x", "y")).alias("to"))
    steps = left.select("key", F.col("x").alias("fx"), F.col("y").alias("fy"), _levels(levels).alias("level")).withColumns(
        {"cx": F.floor(F.col("fx") / size), "cy": F.floor(F.col("fy") / size)})
    bound = steps.join(one, ["level", "cx", "cy"]).groupBy("key").agg(
        F.min(F.hypot(F.col("fx") - F.col("to.x"), F.col("fy") - F.col("to.y"))).alias("bound"))
    return left.join(bound, "key")


def nearest_shapes(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_geom: str, right_geom: str,
                   cell: float = SP.DEFAULT_CELL, right_small: bool = False) -> DataFrame:
    """(left_key, right_key, distance): for every left shape the nearest right one, ties to the smallest key;
    0 if they meet. No rows if there is no right shape. Keys are unique and all column names differ.
    ``right_small`` layers may be broadcast."""
    l, r = cut_lineage(_corners(left, left_key, left_geom)), cut_lineage(_corners(right, right_key, right_geom))
    ends = l.unionByName(r).agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first()
    span = max(ends[2] - ends[0], ends[3] - ends[1]) if ends[0] is not None else 0
    levels = max(0, math.ceil(math.log2(max(span, cell) / cell)))  # at the last, all are neighbours
    bound = F.col("bound") + 0.001  # so that rounding loses no pair
    level = F.greatest(F.lit(0), F.least(F.lit(levels), F.ceil(F.log2(bound / cell)))).cast("int")
    l = upper_bounds(l, r, levels, cell).select(
        F.col("key").alias("lk"), level.alias("level"), (F.col("x0") - bound).alias("lx0"), (F.col("y0") - bound).alias("ly0"),
        (F.col("x1") + bound).alias("lx1"), (F.col("y1") + bound).alias("ly1"))
    r = r.select(F.col("key").alias("rk"), F.col("x0").alias("rx0"), F.col("y0").alias("ry0"), F.col("x1").alias("rx1"),
                 F.col("y1").alias("ry1"), _levels(levels).alias("level"))
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))

    def dealt(df: DataFrame, side: str) -> DataFrame:
        for axis in "xy":
            df = df.withColumn(f"c{axis}", F.explode(SP._cells(F.col(f"{side}{axis}0"), F.col(f"{side}{axis}1"), size)))
        return df
    meet = (F.col("lx0") <= F.col("rx1")) & (F.col("rx0") <= F.col("lx1")) & (F.col("ly0") <= F.col("ry1")) & (F.col("ry0") <= F.col("ly1"))
    own = (F.floor(F.greatest("lx0", "rx0") / size) == F.col("cx")) & (F.floor(F.greatest("ly0", "ry0") / size) == F.col("cy"))
    pairs = dealt(l, "l").join(dealt(r, "r"), ["level", "cx", "cy"]).where(meet & own).select("lk", "rk")
    shapes = pairs.join(left, F.col("lk") == F.col(left_key))
    if right_small:
        shapes = SP.with_bounded_side(shapes.withColumnRenamed("rk", right_key), right, right_key, right_geom, left_key)
    else:
        shapes = shapes.join(right, F.col("rk") == F.col(right_key))
    found = SP.tested(SP.with_shapes(shapes, [left_key, right_key], left_geom, right_geom), right_key, "distance", math.inf)
    best = found.groupBy(left_key).agg(F.min(F.struct("_measure", right_key)).alias("best"))
    return best.select(left_key, F.col(f"best.{right_key}").alias(right_key), F.col("best._measure").alias("distance"))
