"""Clipped shapes and covered land on hand-made and random shapes."""

import numpy as np
import pyarrow as pa
import pytest

from boreal.functions import kernels as K
from boreal.functions import overlay as O


def ring(*pts):
    return np.array([*pts, pts[0]], float)


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def polygon(*parts):
    """Each part is a shell and its holes."""
    return K.make_shape([r for p in parts for r in p], [k == 0 for p in parts for k in range(len(p))], True)


def area(parts):
    return sum(abs(K._twice_signed_area(r)) / 2 * (1 if k == 0 else -1) for p in parts for k, r in enumerate(p))


def shape_of(parts):
    return polygon(*parts)


SQUARE = polygon([box(0, 0, 10, 10)])


@pytest.mark.parametrize("shape, parts, holes, size", [
    (polygon([box(5, 5, 15, 15)]), 1, 0, 25),
    (polygon([box(10, 0, 20, 10)]), 0, 0, 0),                                    # shares an edge only
    (polygon([box(10, 10, 20, 20)]), 0, 0, 0),                                   # shares a corner only
    (polygon([box(0, 0, 10, 10)]), 1, 0, 100),                                   # the same
    (polygon([box(0, 0, 10, 5)]), 1, 0, 50),                                     # inside, with shared edges
    (polygon([box(-5, -5, 15, 15), box(2, 2, 4, 4)]), 1, 1, 96),                 # the hole stays a hole
    (polygon([box(-5, 4, 15, 20), box(-1, 6, 11, 8)]), 2, 0, 40),                # the hole cuts it in two
    (polygon([box(-5, 1, 2, 2)], [box(3, 3, 4, 4)], [box(30, 30, 31, 31)]), 2, 0, 3),  # parts, one outside
    (polygon([ring((0, 0), (5, 5), (0, 10))], [ring((10, 0), (10, 10), (5, 5))]), 2, 0, 50),  # parts touching in a point
    (polygon([box(-5, -5, 15, 15), ring((0, 5), (5, 8), (5, 2))]), 1, 1, 85),    # a hole touching the clip's edge
])
def test_polygons(shape, parts, holes, size):
    for a, b in ((shape, SQUARE), (SQUARE, shape)):
        found = O.clip_polygon(a, b)
        if found is True:
            found = [[box(0, 0, 10, 10)]]
        assert (len(found), sum(len(p) - 1 for p in found)) == (parts, holes)
        assert area(found) == pytest.approx(size)


def star(rng, centre, size, n):
    angle = 2 * np.pi * (np.arange(n) + rng.uniform(0, 0.9, n)) / n
    return ring(*(np.asarray(centre) + size * rng.uniform(0.3, 1, n)[:, None] * np.column_stack([np.cos(angle), np.sin(angle)])))


def test_random_polygons_equal_the_measured_area():
    rng = np.random.default_rng(3)
    for _ in range(400):
        f, z = (polygon([star(rng, rng.uniform(0, 8, 2) + 1_100_000, 6, int(rng.integers(3, 40)))]) for _ in range(2))
        found = O.clip_polygon(f, z)
        if found is True:
            continue
        assert area(found) == pytest.approx(K.measure(f, z), abs=1e-4)
        if found:
            piece = shape_of(found)
            assert K.measure(piece, f) == pytest.approx(area(found), abs=1e-4) and K.measure(piece, z) == pytest.approx(area(found), abs=1e-4)


def test_lines():
    def clip(*pts):
        found = O.clip_line(K.make_shape([np.array(pts, float)], [True], False), SQUARE)
        return found if isinstance(found, bool) else [p[0].tolist() for p in found]
    assert clip((1, 1), (2, 2)) is True
    assert clip((-5, 5), (15, 5)) == [[[0, 5], [10, 5]]]
    assert clip((-5, 0), (15, 0)) == [[[0, 0], [10, 0]]]                          # along the edge
    assert clip((10, 5), (15, 5)) == [] and clip((20, 0), (30, 0)) == []
    assert clip((5, 5), (15, 5), (15, 6), (5, 6)) == [[[5, 5], [10, 5]], [[10, 6], [5, 6]]]


def test_land_under_several_polygons_counts_once():
    many = np.vstack([polygon([box(0, 0, 6, 10)]).edges, polygon([box(4, 0, 20, 5)]).edges, polygon([box(0, 0, 6, 10)]).edges,
                      polygon([box(1, 1, 2, 2)]).edges])
    assert O.region_area(*O.region([SQUARE.edges, many], SQUARE.bbox)) == pytest.approx(80)
    rng = np.random.default_rng(4)
    for _ in range(50):
        zones = [polygon([star(rng, rng.uniform(0, 10, 2), 5, 12)]) for _ in range(6)]
        assert O.region_area(*O.region([SQUARE.edges, np.vstack([z.edges for z in zones])], SQUARE.bbox)) == pytest.approx(
            K._covered_area(SQUARE, zones), abs=1e-4)


def layer(shapes):
    """The edges of many polygons, and which polygon each belongs to."""
    return np.vstack([s.edges for s in shapes]), np.repeat(np.arange(len(shapes)), [len(s.edges) for s in shapes])


@pytest.mark.parametrize("few", [8, 80])
def test_covered_area_equals_the_measured_area(monkeypatch, few):
    monkeypatch.setattr(O, "FEW_EDGES", few)
    rng, at = np.random.default_rng(6), np.array([1_100_000.0, 450_000.0])
    for _ in range(60):
        zone = polygon([star(rng, rng.uniform(0, 1000, 2) + at, 600, int(rng.integers(3, 40)))])
        # also equal ones, and one with a hole that shares an edge with them
        cover = [polygon([star(rng, rng.uniform(0, 1000, 2) + at, 500, 12)]) for _ in range(5)] + [polygon([box(200, 300, 500, 600) + at])] * 2
        cover.append(polygon([box(500, 300, 700, 600) + at, box(550, 350, 600, 400) + at]))
        assert O.covered_area(zone.edges, *layer(cover), (*at - 2000, *at + 3000)) == pytest.approx(K._covered_area(zone, cover), abs=1e-4)


def test_a_deeper_cover_needs_no_more_comparisons(monkeypatch):
    compared, shared = [], O._shared_in_box
    monkeypatch.setattr(O, "_shared_in_box", lambda z, c, b: compared.append((len(z) + len(c)) ** 2) or shared(z, c, b))
    rng, square = np.random.default_rng(7), polygon([box(0, 0, 1600, 1600)])
    work = []
    for n in (200, 2000):
        compared.clear()
        covered = O.covered_area(square.edges, *layer([polygon([star(rng, rng.uniform(-300, 1900, 2), 350, 12)]) for _ in range(n)]), square.bbox)
        work.append(sum(compared))
    assert covered == pytest.approx(1600 ** 2) and work[1] < work[0]


def tile_of(*shapes, **columns):
    """Polygons cut to the tile from (0, 0) to (100, 100), as tasks get them."""
    n = len(shapes)
    pieces = [O.cut_to_box(s.edges, np.zeros(len(s.edges), int), (0, 0, 100, 100))[0].ravel() for s in shapes]
    return pa.table({"key": list(range(n)), "parts": [1] * n, "tx": [0] * n, "ty": [0] * n, "edges": pa.array(pieces, pa.list_(pa.float64())), **columns})


def test_a_polygon_over_the_whole_tile_does_not_cover_its_own_owners_land():
    everywhere, half = polygon([box(-10, -10, 110, 110)]), polygon([box(0, 0, 10, 5)])
    zones = tile_of(SQUARE, SQUARE, owner=["a", "b"])
    found = O.covered_in_tile(zones, tile_of(everywhere, half, owner=["a", "b"]), 100.0)
    assert found["area"].to_pylist() == pytest.approx([50, 100])


def test_united_zones_under_a_whole_cover_count_their_overlap_once():
    zones, cover = tile_of(SQUARE, polygon([box(5, 0, 15, 10)])), tile_of(polygon([box(-10, -10, 110, 110)]))
    assert O.covered_in_tile(zones, cover, 100.0, united=True)["area"].to_pylist() == pytest.approx([150])


def test_groups_of_a_tile_are_measured_together():
    everywhere, half, left = polygon([box(-10, -10, 110, 110)]), polygon([box(0, 0, 10, 5)]), polygon([box(0, 0, 5, 10)])
    zones = tile_of(SQUARE, polygon([box(5, 0, 15, 10)]), groups=[["a", "b", "c"], ["a", "b", "c"]])
    cover = tile_of(everywhere, half, left, groups=[["a"], ["b", "c"], ["c"]])
    found = O.covered_in_tile(zones, cover, 100.0).to_pydict()
    assert dict(zip(zip(found["key"], found["group"]), found["area"])) == pytest.approx(
        {(0, "a"): 100, (0, "b"): 50, (0, "c"): 75, (1, "a"): 100, (1, "b"): 25, (1, "c"): 25})
    found = O.covered_in_tile(zones, cover, 100.0, united=True).to_pydict()
    assert dict(zip(found["group"], found["area"])) == pytest.approx({"a": 150, "b": 50, "c": 75})


def test_many_groups_of_a_deep_cover_equal_each_group_alone():
    rng, square = np.random.default_rng(8), polygon([box(0, 0, 1000, 1000)])
    edges, of = layer([polygon([star(rng, rng.uniform(0, 1000, 2), 150, 12)]) for _ in range(60)])
    groups = rng.random((5, 60)) < 0.3
    found = O.covered_by_group(square.edges, edges, of, groups, square.bbox)
    assert found == pytest.approx([O.covered_area(square.edges, edges[g[of]], of[g[of]], square.bbox) for g in groups])


def test_pairs_tested_together_equal_pairs_tested_alone(monkeypatch):
    rng = np.random.default_rng(9)
    shapes = [polygon([star(rng, rng.uniform(0, 100, 2), 25, int(rng.integers(3, 30)))]) for _ in range(40)]
    # equal, touching, crossing without a corner inside, and in a hole
    shapes += [shapes[0], SQUARE, polygon([box(10, 0, 20, 10)]), polygon([box(10, 10, 20, 20)]), polygon([box(-5, 4, 15, 6)]),
               polygon([box(0, 0, 60, 60), box(10, 10, 50, 50)]), polygon([box(20, 20, 30, 30)])]
    i, j = (c.ravel() for c in np.indices((len(shapes),) * 2))
    met, value = K._answers([shapes[k] for k in i], [shapes[k] for k in j], "overlaps")
    alone, answers = [], K._answers
    monkeypatch.setattr(K, "_answers", lambda ls, rs, mode: alone.append(len(ls)) or answers(ls, rs, mode))
    found = O._overlaps(shapes, shapes, O.Layer(shapes), O.Layer(shapes), i, j)
    assert (found[0] == met).all() and (found[1][met] == value[met]).all() and sum(alone) < len(i) / 5


def test_shapes_of_one_owner_are_not_paired():
    def shapes(*owners):
        coords = pa.array([[[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 0.0]]]]] * len(owners))
        box = {c: [v] * len(owners) for c, v in (("x0", 0.0), ("y0", 0.0), ("x1", 10.0), ("y1", 10.0))}
        return pa.table({"key": list(owners), "owner": owners, "coords": coords, "polygonal": [True] * len(owners),
                         "parts": [1] * len(owners), "tx": [0] * len(owners), "ty": [0] * len(owners), **box})
    found = O.pairs_in_tile(shapes("a", "b"), shapes("a", "c"), "overlaps", 100.0)
    assert list(zip(*found.to_pydict().values())) == [("a", "c", 1.0), ("b", "a", 1.0), ("b", "c", 1.0)]
