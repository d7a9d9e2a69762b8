"""Exact predicates and measures of the per-pair geometry kernel on hand-made shapes."""

import tracemalloc

import numpy as np
import pytest

from boreal.functions.kernels import _covered_area, distance, locate, make_shape, measure, meets


def box(x0, y0, x1, y1, holes=(), ccw=True):
    ring = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)
    if not ccw:
        ring = ring[::-1]
    rings, shells = [ring], [True]
    for a, b, c, d in holes:
        rings.append(np.array([[a, b], [a, d], [c, d], [c, b], [a, b]], float))
        shells.append(False)
    return make_shape(rings, shells, True)


def line(*pts):
    return make_shape([np.array(pts, float)], [True], False)


ZONE = box(0, 0, 10, 10)


@pytest.mark.parametrize("shape,meet,area", [
    (box(20, 20, 30, 30), False, 0.0),                      # disjoint
    (make_shape([np.array([[11, 0], [20, 9], [20, 0], [11, 0]], float)], [True], True), False, 0.0),  # boxes overlap, shapes do not
    (box(10, 10, 12, 12), True, 0.0),                       # corner only
    (box(10, 0, 12, 10), True, 0.0),                        # shared edge
    (box(0, 0, 10, 10), True, 100.0),                       # identical
    (box(0, 0, 10, 10, ccw=False), True, 100.0),            # identical, clockwise
    (box(2, 2, 4, 4), True, 4.0),                           # inside
    (box(-5, -5, 15, 15), True, 100.0),                     # contains
    (make_shape([np.array([[5, -1], [6, -1], [6, 11], [5, 11], [5, -1]], float)], [True], True), True, 10.0),
])
def test_polygon_against_polygon(shape, meet, area):
    assert meets(shape, ZONE) is meet
    assert measure(shape, ZONE) == pytest.approx(area, abs=1e-9)


def test_holes():
    holed = box(0, 0, 10, 10, holes=[(2, 2, 8, 8)])
    assert not meets(box(3, 3, 4, 4), holed)              # strictly inside the hole
    assert meets(box(2, 2, 8, 8), holed)                  # fills the hole: touches only
    assert measure(box(2, 2, 8, 8), holed) == 0.0
    assert measure(box(1, 1, 5, 5), holed) == pytest.approx(16 - 9)


def test_multipart_second_part_inside():
    far = np.array([[20, 20], [21, 20], [21, 21], [20, 20]], float)
    near = np.array([[1, 1], [2, 1], [2, 2], [1, 1]], float)
    assert meets(make_shape([far, near], [True, True], True), ZONE)


def test_lines():
    assert meets(line([12, 5], [10, 5]), ZONE)            # ends on the boundary
    assert measure(line([12, 5], [10, 5]), ZONE) == 0.0
    assert measure(line([0, 0], [10, 0]), ZONE) == pytest.approx(10.0)   # runs along it
    assert measure(line([-5, 5], [15, 5]), ZONE) == pytest.approx(10.0)
    assert meets(line([0, 20], [10, 20]), ZONE) is False
    assert meets(line([5, 5], [5, 6]), line([4, 5.5], [6, 5.5]))


def test_repeated_vertices_change_nothing():
    ring = np.array([[0, 0], [4, 0], [4, 0], [4, 4], [0, 4], [0, 4], [0, 0]], float)
    assert measure(make_shape([ring], [True], True), ZONE) == pytest.approx(16.0)


def test_distance():
    assert distance(line([12, 5], [15, 5]), ZONE) == pytest.approx(2.0)
    assert distance(box(13, 14, 20, 20), ZONE) == pytest.approx(5.0)
    assert distance(box(2, 2, 3, 3), ZONE) == 0.0


def test_union_counts_overlaps_once():
    assert _covered_area(box(0, 0, 10, 10), [box(0, 0, 6, 10), box(4, 0, 20, 5)]) == pytest.approx(80.0)
    assert _covered_area(box(0, 0, 10, 10), [box(20, 20, 30, 30)]) == 0.0
    assert _covered_area(box(2, 2, 3, 3), [box(0, 0, 10, 10)]) == pytest.approx(1.0)


def test_random_boxes_against_closed_form():
    rng = np.random.default_rng(7)
    for _ in range(200):
        a = sorted(rng.integers(0, 20, 2)), sorted(rng.integers(0, 20, 2))
        b = sorted(rng.integers(0, 20, 2)), sorted(rng.integers(0, 20, 2))
        if a[0][0] == a[0][1] or a[1][0] == a[1][1] or b[0][0] == b[0][1] or b[1][0] == b[1][1]:
            continue
        sa = box(a[0][0], a[1][0], a[0][1], a[1][1])
        sb = box(b[0][0], b[1][0], b[0][1], b[1][1])
        w = min(a[0][1], b[0][1]) - max(a[0][0], b[0][0])
        h = min(a[1][1], b[1][1]) - max(a[1][0], b[1][0])
        assert meets(sa, sb) == (w >= 0 and h >= 0)
        assert measure(sa, sb) == pytest.approx(max(w, 0) * max(h, 0), abs=1e-9)


def test_shares_interior_agrees_with_measure():
    from boreal.functions.kernels import shares_interior

    holed = box(0, 0, 10, 10, holes=[(2, 2, 8, 8)])
    cases = [(box(10, 0, 12, 10), ZONE), (box(2, 2, 8, 8), holed), (box(1, 1, 5, 5), holed),
             (box(0, 0, 10, 10, ccw=False), ZONE), (box(-5, -5, 15, 15), ZONE),
             (line([0, 0], [10, 0]), ZONE), (line([12, 5], [10, 5]), ZONE), (line([-5, 5], [15, 5]), ZONE)]
    for a, b in cases:
        assert shares_interior(a, b) == (measure(a, b) > 1e-6)
    rng = np.random.default_rng(5)
    for _ in range(150):
        x0, x1 = sorted(rng.choice(20, 2, replace=False))
        y0, y1 = sorted(rng.choice(20, 2, replace=False))
        u0, u1 = sorted(rng.choice(20, 2, replace=False))
        v0, v1 = sorted(rng.choice(20, 2, replace=False))
        sa, sb = box(x0, y0, x1, y1), box(u0, v0, u1, v1)
        assert shares_interior(sa, sb) == (measure(sa, sb) > 1e-6)


def test_many_points_are_located_in_little_memory():
    turn = np.linspace(0, 2 * np.pi, 1001)
    corners = 100 * np.column_stack([np.cos(turn), np.sin(turn)])
    points = np.random.default_rng(3).uniform(-100, 100, (5000, 2))
    tracemalloc.start()
    inside, _ = locate(points, np.hstack([corners[:-1], corners[1:]]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    radius = np.hypot(*points.T)
    assert inside[radius < 99.99].all() and not inside[radius > 100].any()
    assert peak < 20_000_000
