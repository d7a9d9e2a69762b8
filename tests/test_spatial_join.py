"""The grid spatial join against a brute-force all-pairs test on shapes made up by the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from boreal.functions import geometry as G
from boreal.functions import kernels as K
from boreal.operators import spatial as SP
from boreal.operators.graph import connected_components
from boreal.sources.tables import LayerStats


def _poly(rng, cx, cy, r, n):
    ang = np.sort(rng.uniform(0, 2 * np.pi, n))
    rad = r * rng.uniform(0.4, 1.0, n)
    pts = [(cx + a * np.cos(t), cy + a * np.sin(t)) for a, t in zip(rad, ang)]
    pts.append(pts[0])
    return "POLYGON ((" + ", ".join(f"{x:.2f} {y:.2f}" for x, y in pts) + "))"


def _line(rng, cx, cy, r, n):
    pts = [(cx + rng.uniform(-r, r), cy + rng.uniform(-r, r)) for _ in range(n)]
    return "LINESTRING (" + ", ".join(f"{x:.2f} {y:.2f}" for x, y in pts) + ")"


@pytest.fixture(scope="module")
def shapes(spark):
    rng = np.random.default_rng(11)
    feats = [(i, _poly(rng, *rng.uniform(0, 20000, 2), rng.uniform(50, 1500), int(rng.integers(3, 30))))
             for i in range(150)]
    feats += [(1000 + i, _line(rng, *rng.uniform(0, 20000, 2), 2000, int(rng.integers(2, 8)))) for i in range(60)]
    # odd rows: missing, empty and cut-off text, a feature exactly on a zone edge, a repeat
    feats += [(2000, None), (2001, "POLYGON EMPTY"), (2002, "POLYGON ((1 2, 3 4"),
              (2003, "POLYGON ((5000 0, 6000 0, 6000 1000, 5000 1000, 5000 0))"), (1, feats[1][1])]
    zones = [(9000 + i, _poly(rng, *rng.uniform(0, 20000, 2), rng.uniform(2000, 6000), int(rng.integers(20, 200))))
             for i in range(12)]
    zones.append((9100, "POLYGON ((0 0, 5000 0, 5000 5000, 0 5000, 0 0), (1000 1000, 1000 2000, 2000 2000, 2000 1000, 1000 1000))"))
    f = G.with_geometry(spark.createDataFrame(feats, "feature_id long, wkt string"), "wkt", "polygon")
    f = f.withColumn("geom_fault", F.lit(None))
    z = G.with_geometry(spark.createDataFrame(zones, "zone_id long, wkt string"), "wkt", "polygon")
    return f.select("feature_id", "geom"), z.select(F.col("zone_id").alias("z_id"), F.col("geom").alias("zgeom"))


def _brute(f_rows, z_rows, fn):
    fs = [(r[0], K.shapes_from_arrow(_arrow([r[1]]), r[2])[0]) for r in f_rows]
    zs = [(r[0], K.shapes_from_arrow(_arrow([r[1]]), True)[0]) for r in z_rows]
    return {(a, b): fn(sa, sb) for a, sa in fs for b, sb in zs if sa is not None and sb is not None}


def _arrow(values):
    import pyarrow as pa
    return pa.array(values, type=pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))


def _rows(df, key, geom):
    return [(r[0], r[1], r[2]) for r in df.select(key, F.col(geom)["coords"], F.col(geom)["kind"].isin(*G.POLYGON_KINDS)).collect()]


@pytest.mark.parametrize("small,cell", [(True, 5000.0), (False, 5000.0), (True, 700.0), (False, 30000.0)])
def test_meets_equals_brute_force(spark, shapes, small, cell):
    f, z = shapes
    pairs = SP.spatial_pairs(f, z, right_geom="zgeom", right_key="z_id", right_small=small, cell=cell)
    got = sorted({(r[0], r[1]) for r in pairs.select("feature_id", "z_id").collect()})
    truth = _brute(_rows(f, "feature_id", "geom"), _rows(z, "z_id", "zgeom"), K.meets)
    assert got == sorted(k for k, v in truth.items() if v)
    # each pair appears once per input copy: the reference-point rule leaves no grid duplicates
    repeated = pairs.where("feature_id = 1").count()
    assert pairs.count() == len(got) + repeated // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_overlaps_equals_brute_force(spark, shapes):
    f, z = shapes
    got = {(r[0], r[1]): r[2] for r in SP.spatial_pairs(f, z, right_geom="zgeom", right_key="z_id", mode="overlaps", right_small=True,
                                                         cell=2000.0).select("feature_id", "z_id", "_measure").collect()}
    truth = _brute(_rows(f, "feature_id", "geom"), _rows(z, "z_id", "zgeom"), lambda a, b: (K.meets(a, b), K.shares_interior(a, b)))
    assert got == {k: float(shared) for k, (met, shared) in truth.items() if met}


def test_pairs_in_clear_cells_bring_no_shapes_to_the_exact_test(spark, shapes):
    f, z = shapes
    boxes, clear = (SP.candidate_pairs(f, z, "geom", "zgeom", "z_id", True, 2000.0, settle=s).cache() for s in (None, "all"))
    left_open = clear.where("_lc is not null").count()
    assert 0 < left_open < clear.count() < boxes.count()
    assert clear.where("_inside and (_lc is not null or _rc is not null)").isEmpty()
    boxes.unpersist(), clear.unpersist()


def test_a_zone_is_not_sent_with_each_of_its_pairs(spark):
    square = "POLYGON (({0} 0, {1} 0, {1} 9, {0} 9, {0} 0))"
    many = spark.range(5000).selectExpr("id", f"'{square.format(1, 2)}' w")
    f = G.with_geometry(many, "w", "polygon").select("id", "geom")
    z = G.with_geometry(spark.createDataFrame([(1, square.format(0, 5))], "z_id long, w string"), "w", "polygon", "zgeom").select("z_id", "zgeom")
    pairs = SP.candidate_pairs(f, z, "geom", "zgeom", "z_id", True)
    assert pairs.count() == 5000
    assert 0 < pairs.where("_rc is not null").count() <= SP.PARTS_PER_TASK * SP.pair_partitions(spark)
    assert SP.spatial_pairs(f, z, right_key="z_id", right_small=True).count() == 5000


@pytest.mark.parametrize("cell", [300.0, 1000.0, 50000.0])
def test_cells_tell_inside_from_apart(cell):
    rng = np.random.default_rng(5)
    outer = np.array([[0, 0], [9000, 500], [7000, 8000], [400, 6000], [0, 0]], dtype=float)
    hole = np.array([[3000, 3000], [3000, 5000], [5000, 5000], [5000, 3000], [3000, 3000]], dtype=float)
    s = K.make_shape([outer, hole], [True, False], True)
    cx, cy, side = K.cell_sides(s, cell)
    assert len(set(zip(cx, cy))) == len(cx) == (9000 // cell + 1) * (8000 // cell + 1)
    for x, y, k in zip(cx, cy, side):
        inside = K.locate((rng.random((20, 2)) + [x, y]) * cell, s.edges)[0]
        assert k == 0 or (inside.all() if k == 1 else not inside.any())
    assert cell > 1000 or {-1, 0, 1} == set(side)


def test_a_zone_of_very_many_cells_is_not_broadcast(spark):
    wide = G.with_geometry(spark.createDataFrame(
        [("POLYGON ((0 0, 9000000 0, 9000000 9000000, 0 9000000, 0 0))",)], "w string"), "w", "polygon")
    cells = wide.select(SP.n_cells("geom")).first()[0]
    assert cells == 1801 ** 2
    assert not SP.may_broadcast(LayerStats(1, 5, cells)) and SP.may_broadcast(LayerStats(1, 5, 100))


def test_measure_and_distance_match_kernel(spark, shapes):
    f, z = shapes
    got = {(r[0], r[1]): r[2] for r in SP.spatial_pairs(f, z, right_geom="zgeom", right_key="z_id", mode="measure",
                                                         right_small=True).select("feature_id", "z_id", "_measure").collect()}
    truth = _brute(_rows(f, "feature_id", "geom"), _rows(z, "z_id", "zgeom"), K.measure)
    for k, v in got.items():
        assert v == pytest.approx(truth[k], rel=1e-9, abs=1e-6)
    near = {(r[0], r[1]): r[2] for r in SP.spatial_pairs(f, z, right_geom="zgeom", right_key="z_id", mode="distance",
                                                          within=800.0, right_small=True, cell=5000.0)
            .select("feature_id", "z_id", "_measure").collect()}
    dist = _brute(_rows(f, "feature_id", "geom"), _rows(z, "z_id", "zgeom"), K.distance)
    assert set(near) == {k for k, v in dist.items() if v <= 800.0}


def test_connected_components_equal_union_find(spark):
    rng = np.random.default_rng(3)
    n = 300
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, (260, 2))]
    edges += [(i, i + 1) for i in range(100, 180)]  # a long chain
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n):
        comp.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in comp.values() for v in members}
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert got == want
