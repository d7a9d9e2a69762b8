"""Distributed spatial joins.

A spatial join is planned as ordinary DataFrame operations so that Catalyst and AQE keep
control of partitioning:

1. each side's bounding box is exploded to the grid cells it covers (``sequence`` +
   ``explode``);
2. the sides are equi-joined on the cell, with a bounding-box test as the join condition;
3. a pair is kept only in the cell holding the lower-left corner of the two boxes'
   intersection, which removes grid duplicates without a ``distinct`` shuffle;
4. each zone's cells are told apart once: wholly inside the zone, apart from it, or near its
   border. A feature within one cell of the first two kinds is settled in Spark columns: the
   pair is dropped, or goes on without its shapes;
5. the exact test runs in a ``mapInArrow`` stage over the pairs left open (numpy, see
   ``boreal.functions.kernels``).

A side whose size is bounded (a boundary layer) is broadcast after its rows, vertices and grid
cells have been counted; otherwise both sides are shuffled on the cell and AQE splits
skewed cells. Nothing is collected to the driver except those size checks.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import kernels, overlay

cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(overlay)

DEFAULT_CELL = 5000.0  # metres
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_VERTICES = 5_000_000  # about 80 MB of coordinates
BROADCAST_MAX_CELLS = 1_000_000  # rows of the cell index, about 80 MB
PARTS_PER_TASK = 8  # of the pairs of one broadcast shape, so that all tasks get about as many


def may_broadcast(stats) -> bool:
    """Whether a layer with these checked counts is small enough to broadcast."""
    return (stats is not None and stats.rows <= BROADCAST_MAX_ROWS and stats.vertices <= BROADCAST_MAX_VERTICES
            and stats.cells <= BROADCAST_MAX_CELLS)


def n_cells(geom: str, cell: float = DEFAULT_CELL) -> F.Column:
    """How many grid cells a shape's box covers."""
    g = F.col(geom)
    wide, high = (F.floor(g[f"{a}max"] / cell) - F.floor(g[f"{a}min"] / cell) + 1 for a in "xy")
    return wide * high


def pair_partitions(spark) -> int:
    """Partitions for the exact-test stage: the session's shuffle width, and at least one
    per core, given as an explicit number so AQE does not merge them back into one task."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, spark.sparkContext.defaultParallelism)


def _cells(lo: F.Column, hi: F.Column, cell: float) -> F.Column:
    return F.sequence(F.floor(lo / cell).cast("long"), F.floor(hi / cell).cast("long"))


def _prep(df: DataFrame, geom: str, prefix: str, pad: float = 0.0) -> DataFrame:
    g = F.col(geom)
    return df.withColumns({
        f"{prefix}x0": g["xmin"] - pad, f"{prefix}y0": g["ymin"] - pad,
        f"{prefix}x1": g["xmax"] + pad, f"{prefix}y1": g["ymax"] + pad,
    })


def spatial_pairs(left: DataFrame, right: DataFrame, *, left_geom: str = "geom",
                  right_geom: str = "zgeom", right_key: str = "zone_id", mode: str = "meets",
                  right_small: bool = False, cell: float = DEFAULT_CELL,
                  within: float | None = None, keep_all: bool = False) -> DataFrame:
    """Pairs of left and right rows that meet (share a point, touching included).

    ``left`` and ``right`` must have disjoint column names; their geometry struct columns are
    consumed. Rows with null coordinates never pair. Output: all other columns of both
    sides plus ``_meets`` (boolean) and ``_measure`` (double):

    * ``mode='meets'``: only meeting pairs;
    * ``mode='measure'``: meeting pairs with ``_measure`` = shared area (polygon left) or
      length of the left line inside the right polygon;
    * ``mode='overlaps'``: meeting pairs with ``_measure`` 1.0 when they share interior (area,
      or length for a line), else 0.0 (touching only);
    * ``mode='distance'``: pairs within ``within`` metres with ``_measure`` = distance.

    ``keep_all`` keeps every bounding-box candidate (with ``_meets`` false where the shapes
    do not meet), which left joins use.
    """
    pad = float(within or 0.0)
    settle = None if keep_all or mode == "distance" else "apart" if mode == "measure" else "all"
    pairs = candidate_pairs(left, right, left_geom, right_geom, right_key, right_small, cell, pad, settle)
    keep = None if keep_all else pad if mode == "distance" else True
    return tested(pairs, right_key, mode, keep)


def candidate_pairs(left: DataFrame, right: DataFrame, left_geom: str, right_geom: str, right_key: str,
                    right_small: bool = False, cell: float = DEFAULT_CELL, pad: float = 0.0,
                    settle: str | None = "apart") -> DataFrame:
    """Pairs whose bounding boxes come within ``pad``, in the form that exact tests take: both sides'
    columns, their coordinates (``_lc``, ``_rc``) and whether they are polygons (``_lp``, ``_rp``).

    With ``settle`` 'apart', pairs are dropped whose cells show that the shapes don't meet; with 'all',
    ``_inside`` also marks the left shapes that lie inside the right one, and these come without
    coordinates. Neither goes with a ``pad``."""
    lcols = [c for c in left.columns if c != left_geom]
    rcols = [c for c in right.columns if c != right_geom]
    l = _prep(left.where(F.col(left_geom)["coords"].isNotNull()), left_geom, "_l", pad)
    r = _prep(right.where(F.col(right_geom)["coords"].isNotNull()), right_geom, "_r")
    l = l.withColumn("_cx", F.explode(_cells(F.col("_lx0"), F.col("_lx1"), cell))) \
         .withColumn("_cy", F.explode(_cells(F.col("_ly0"), F.col("_ly1"), cell)))
    rbox = ["_rx0", "_ry0", "_rx1", "_ry1"]
    if settle and not pad:
        cells = F.arrow_udf(kernels.cells_of(cell), "array<struct<cx: long, cy: long, side: tinyint>>")
        r = r.withColumn("_cell", F.explode(cells(F.col(right_geom)["coords"], _polygonal(right_geom)))) \
             .withColumns({"_rcx": F.col("_cell.cx"), "_rcy": F.col("_cell.cy"), "_side": F.col("_cell.side")})
    else:
        r = r.withColumn("_rcx", F.explode(_cells(F.col("_rx0"), F.col("_rx1"), cell))) \
             .withColumn("_rcy", F.explode(_cells(F.col("_ry0"), F.col("_ry1"), cell))).withColumn("_side", F.lit(0))
    r = r.withColumn("_rk", F.col(right_key))
    # light cell index of a bounded side; its geometry is attached after the dedup
    rc = F.broadcast(r.select("_rk", *rbox, "_rcx", "_rcy", "_side")) if right_small else r
    cond = ((F.col("_cx") == F.col("_rcx")) & (F.col("_cy") == F.col("_rcy"))
            & (F.col("_lx0") <= F.col("_rx1")) & (F.col("_rx0") <= F.col("_lx1"))
            & (F.col("_ly0") <= F.col("_ry1")) & (F.col("_ry0") <= F.col("_ly1")))
    j = l.join(rc, cond, "inner")
    # reference-point rule: keep the pair only in the cell holding the lower-left corner
    # of the two boxes' intersection
    j = j.where((F.floor(F.greatest("_lx0", "_rx0") / cell) == F.col("_cx"))
                & (F.floor(F.greatest("_ly0", "_ry0") / cell) == F.col("_cy")))
    within_cell = ((F.floor(F.col("_lx0") / cell) == F.floor(F.col("_lx1") / cell))
                   & (F.floor(F.col("_ly0") / cell) == F.floor(F.col("_ly1") / cell)))
    j = j.where(~within_cell | (F.col("_side") >= 0))
    known = []
    if settle == "all":
        j = j.withColumn("_inside", within_cell & (F.col("_side") == 1))
        j = j.withColumn(left_geom, F.when(~F.col("_inside"), F.col(left_geom)))
        known = ["_inside"]
    if right_small:
        j = with_bounded_side(j.select(*lcols, left_geom, "_rk", *known), right.withColumn("_rk", F.col(right_key)), "_rk", right_geom,
                              lcols[0], "_inside" if known else None)
    elif known:
        j = j.withColumn(right_geom, F.when(~F.col("_inside"), F.col(right_geom)))
    return with_shapes(j, lcols + rcols + known, left_geom, right_geom)


def with_bounded_side(pairs: DataFrame, right: DataFrame, key: str, geom: str, spread_by: str, settled: str | None = None) -> DataFrame:
    """``pairs`` with the columns of ``right``, a layer that may be broadcast, joined by ``key``.

    Pairs are dealt anew, as the cost of a test varies widely and features of one busy area would otherwise
    stay in the few tasks that scanned them. A task gets its pairs by ``key``, and only the first with a
    shape brings it (``kernels._cached_shapes`` keeps it for the others): a border of thousands of vertices
    is not copied for each pair. Pairs marked ``settled`` need no shape."""
    n = pair_partitions(pairs.sparkSession)
    dealt = pairs.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS_PER_TASK * n))).repartition(n, F.col(key), F.col("_part"))
    nth = F.row_number().over(Window.partitionBy(key, "_part").orderBy(settled or spread_by))
    first = (F.col("_nth") == 1) & (~F.col(settled) if settled else F.lit(True))
    return dealt.withColumn("_nth", nth).join(F.broadcast(right), key).withColumn(geom, F.when(first, F.col(geom))).drop("_part", "_nth")


def _polygonal(geom: str) -> F.Column:
    return F.col(geom)["kind"].isin("POLYGON", "MULTIPOLYGON")


def with_shapes(pairs: DataFrame, columns: list[str], left_geom: str, right_geom: str) -> DataFrame:
    return pairs.select(
        *columns,
        F.col(left_geom)["coords"].alias("_lc"),
        _polygonal(left_geom).alias("_lp"),
        F.col(right_geom)["coords"].alias("_rc"),
        _polygonal(right_geom).alias("_rp"),
    )


def _exact(pairs: DataFrame, run, fields: list[T.StructField]) -> DataFrame:
    kept = [f for f in pairs.schema.fields if f.name not in ("_lc", "_lp", "_rc", "_rp", "_inside")]
    return pairs.mapInArrow(run, T.StructType(kept + fields))


def tested(pairs: DataFrame, right_key: str | None, mode: str, keep=True) -> DataFrame:
    """``_meets`` and ``_measure`` of candidate pairs; ``keep`` is what the kernel keeps."""
    fn = functools.partial(kernels.pair_batches, mode=mode, left=("_lc", "_lp"), right=("_rc", "_rp"),
                           right_key=right_key if right_key in pairs.columns else None, keep_only=keep,
                           inside="_inside" if "_inside" in pairs.columns else None)
    return _exact(pairs, fn, [T.StructField("_meets", T.BooleanType()), T.StructField("_measure", T.DoubleType())])


def clipped(pairs: DataFrame, right_key: str | None, out: str = "piece") -> DataFrame:
    """Candidate pairs that share area, or length for lines, with ``out``: the left shape clipped to
    the right polygon, as a geometry struct. A shape wholly inside comes back as it was."""
    coords = pairs.schema["_lc"].dataType
    found = _exact(pairs.withColumn("_line", ~F.col("_lp")), functools.partial(
        overlay.clip_batches, left=("_lc", "_lp"), right=("_rc", "_rp"), right_key=right_key), [T.StructField("_clip", coords)])
    vertices = F.flatten(F.flatten("_clip"))
    kind = F.concat(F.when(F.size("_clip") > 1, "MULTI").otherwise(""), F.when(F.col("_line"), "LINESTRING").otherwise("POLYGON"))
    columns = [c for c in found.columns if c not in ("_line", "_clip")]
    boxed = found.withColumns({"_x": F.transform(vertices, lambda v: v[0]), "_y": F.transform(vertices, lambda v: v[1])})
    return boxed.select(*columns, F.struct(
        kind.alias("kind"), F.lit(3005).alias("srid"), F.col("_clip").alias("coords"), F.array_min("_x").alias("xmin"),
        F.array_min("_y").alias("ymin"), F.array_max("_x").alias("xmax"), F.array_max("_y").alias("ymax")).alias(out))


def zone_frame(zones: DataFrame, keep: list[str], prefix: str = "z") -> DataFrame:
    """Rename a zone layer's ``zone_id``/``geom`` and chosen attributes for a pair join."""
    cols = [F.col("zone_id").alias(f"{prefix}_id"), F.col("geom").alias(f"{prefix}geom")]
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in keep]
    return zones.select(*cols)


def meets_zone(features: DataFrame, zones: DataFrame, zone_keep: list[str], *, prefix: str,
               small: bool = False, mode: str = "meets", geom: str = "geom",
               cell: float = DEFAULT_CELL) -> DataFrame:
    """Feature x zone pairs that meet. Zone columns come out as ``<prefix>_id`` and
    ``<prefix>_<attribute>``; ``_measure`` is set in ``measure`` mode."""
    z = zone_frame(zones, zone_keep, prefix)
    return spatial_pairs(features, z, left_geom=geom, right_geom=f"{prefix}geom",
                         right_key=f"{prefix}_id", mode=mode, right_small=small, cell=cell)
