"""Exact planar geometry answers for single rows or pairs, evaluated inside Spark tasks.

Spark plans all the work here (bounding boxes, grid cells, candidate pairs, broadcasts and
shuffles); this module only answers small per-row questions with numpy once Spark has
brought the two coordinate arrays together:

* ``meets``: the shapes share at least one point (touching counts);
* ``measure``: area of the intersection of two polygons, or length of a line inside a
  closed polygon;
* ``distance``: least Euclidean distance (0 when they meet).

Areas use Green's theorem over the boundary pieces of the result: every edge is split where
it meets the other shapes, and a piece belongs to the result boundary when the result lies on
exactly one side of it (tested with two probe points just off its midpoint). This handles
holes, multipart shapes, shared edges and identical shapes without building polygons.

The module depends only on numpy and pyarrow and is pickled by value into tasks, so
executors need no copy of this package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

TOL = 1e-6  # metres: points closer than this to an edge lie on it
PROBE = 1e-5  # metres: distance of the side probes from a boundary piece
AREA_EPS = 1e-6  # square metres: smaller intersections count as touching only
CHUNK = 131_072  # largest point x edge matrix built at once, 1 MB: a test holds a dozen of them
MARGIN = 0.01  # metres: a grid cell this close to an edge is not clear of it
KEPT_EDGES = 250_000  # edges of repeated shapes that a task keeps, about 8 MB


class Shape:
    """Edges of one geometry; polygon rings are oriented with the interior on the left."""

    __slots__ = ("polygonal", "edges", "anchors", "bbox")

    def __init__(self, polygonal: bool, edges: np.ndarray, anchors: np.ndarray):
        self.polygonal = polygonal
        self.edges = edges
        self.anchors = anchors
        if len(edges):
            xs = np.concatenate([edges[:, 0], edges[:, 2], anchors[:, 0]])
            ys = np.concatenate([edges[:, 1], edges[:, 3], anchors[:, 1]])
        else:
            xs, ys = anchors[:, 0], anchors[:, 1]
        self.bbox = (xs.min(), ys.min(), xs.max(), ys.max())


def _twice_signed_area(ring: np.ndarray) -> float:
    r = ring - ring[0]
    return float(np.dot(r[:-1, 0], r[1:, 1]) - np.dot(r[1:, 0], r[:-1, 1]))


def make_shape(rings: list, shells: list, polygonal: bool) -> Shape | None:
    """Build a Shape from rings (or line parts) given as (k, 2) arrays."""
    segs = []
    anchors = []
    for ring, shell in zip(rings, shells):
        if len(ring) == 0:
            continue
        if shell or not polygonal:
            anchors.append(ring[0])
        if polygonal and len(ring) >= 3:
            a = _twice_signed_area(ring)
            if (a < 0) == bool(shell):
                ring = ring[::-1]
        if len(ring) >= 2:
            e = np.hstack([ring[:-1], ring[1:]])
            keep = (e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])
            segs.append(e[keep])
    if not anchors:
        return None
    edges = np.vstack(segs) if segs else np.empty((0, 4))
    return Shape(polygonal, edges, np.asarray(anchors, dtype=float))


def _near(edges: np.ndarray, bbox, pad: float = TOL) -> np.ndarray:
    """Edges whose bounds come within ``pad`` of a box."""
    if len(edges) == 0:
        return edges
    x0, y0, x1, y1 = bbox
    emin_x = np.minimum(edges[:, 0], edges[:, 2])
    emax_x = np.maximum(edges[:, 0], edges[:, 2])
    emin_y = np.minimum(edges[:, 1], edges[:, 3])
    emax_y = np.maximum(edges[:, 1], edges[:, 3])
    keep = (emax_x >= x0 - pad) & (emin_x <= x1 + pad) & (emax_y >= y0 - pad) & (emin_y <= y1 + pad)
    return edges[keep]


def _ray_edges(edges: np.ndarray, bbox) -> np.ndarray:
    """Edges that can decide point location for points inside ``bbox``: those in its y band
    reaching its left side (a +x ray from any such point only meets these)."""
    if len(edges) == 0:
        return edges
    x0, y0, x1, y1 = bbox
    emax_x = np.maximum(edges[:, 0], edges[:, 2])
    emin_y = np.minimum(edges[:, 1], edges[:, 3])
    emax_y = np.maximum(edges[:, 1], edges[:, 3])
    keep = (emax_x >= x0 - TOL) & (emax_y >= y0 - TOL) & (emin_y <= y1 + TOL)
    return edges[keep]


def _boxes_meet(a, b, pad: float = TOL) -> bool:
    return a[0] <= b[2] + pad and b[0] <= a[2] + pad and a[1] <= b[3] + pad and b[1] <= a[3] + pad


def locate(points: np.ndarray, edges: np.ndarray, boundary: bool = True):
    """(strictly inside, on boundary) for each point against a polygon's edges (even-odd).
    With ``boundary`` false the on-boundary test is skipped (all False), for probe points
    that are off every edge by construction."""
    k = len(points)
    inside = np.zeros(k, dtype=bool)
    on = np.zeros(k, dtype=bool)
    if k == 0 or len(edges) == 0:
        return inside, on
    bb = (points[:, 0].min(), points[:, 1].min(), points[:, 0].max(), points[:, 1].max())
    edges = _ray_edges(edges, bb)
    if len(edges) == 0:
        return inside, on
    x1, y1, x2, y2 = edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3]
    dx = x2 - x1
    dy = y2 - y1
    ll = dx * dx + dy * dy
    ll = np.where(ll == 0, 1.0, ll)
    dys = np.where(dy == 0, 1.0, dy)
    step = max(1, CHUNK // len(edges))
    for s in range(0, k, step):
        px = points[s:s + step, 0:1]
        py = points[s:s + step, 1:2]
        ex = px - x1
        ey = py - y1
        if boundary:
            tt = np.clip((ex * dx + ey * dy) / ll, 0.0, 1.0)
            d2 = (ex - tt * dx) ** 2 + (ey - tt * dy) ** 2
            on_s = (d2 <= TOL * TOL).any(axis=1)
        else:
            on_s = np.zeros(len(px), dtype=bool)
        straddle = (y1 > py) != (y2 > py)
        xint = x1 + ey * dx / dys
        crosses = straddle & (px < xint)
        in_s = (crosses.sum(axis=1) % 2 == 1) & ~on_s
        inside[s:s + step] = in_s
        on[s:s + step] = on_s
    return inside, on


def _pair_matrices(A: np.ndarray, B: np.ndarray):
    ax, ay = A[:, 0:1], A[:, 1:2]
    rx, ry = (A[:, 2] - A[:, 0])[:, None], (A[:, 3] - A[:, 1])[:, None]
    bx, by = B[None, :, 0], B[None, :, 1]
    sx, sy = (B[:, 2] - B[:, 0])[None, :], (B[:, 3] - B[:, 1])[None, :]
    qx, qy = bx - ax, by - ay
    d = rx * sy - ry * sx
    rn = np.hypot(rx, ry)
    sn = np.hypot(sx, sy)
    par = np.abs(d) <= 1e-12 * rn * sn
    dd = np.where(par, 1.0, d)
    t = (qx * sy - qy * sx) / dd
    u = (qx * ry - qy * rx) / dd
    tol_a = TOL / rn
    tol_b = TOL / sn
    hit = ~par & (t >= -tol_a) & (t <= 1 + tol_a) & (u >= -tol_b) & (u <= 1 + tol_b)
    col = par & (np.abs(qx * ry - qy * rx) / rn <= TOL)
    rr = rn * rn
    t0 = (qx * rx + qy * ry) / rr
    t1 = ((qx + sx) * rx + (qy + sy) * ry) / rr
    colhit = col & (np.maximum(t0, t1) >= -tol_a) & (np.minimum(t0, t1) <= 1 + tol_a)
    return hit, colhit, t, u, t0, t1, qx, qy, rx, ry, sx, sy


def edges_meet(A: np.ndarray, B: np.ndarray) -> bool:
    """Whether any closed segment of A meets any closed segment of B."""
    if len(A) == 0 or len(B) == 0:
        return False
    step = max(1, CHUNK // len(B))
    for s in range(0, len(A), step):
        hit, colhit = _pair_matrices(A[s:s + step], B)[:2]
        if hit.any() or colhit.any():
            return True
    return False


def _split_points(A: np.ndarray, B: np.ndarray):
    """Parameters where edges of A are cut by edges of B, and vice versa."""
    ia, ta, ib, tb = [], [], [], []
    if len(A) == 0 or len(B) == 0:
        e = np.empty(0)
        return e.astype(int), e, e.astype(int), e
    step = max(1, CHUNK // len(B))
    for s in range(0, len(A), step):
        hit, colhit, t, u, t0, t1, qx, qy, rx, ry, sx, sy = _pair_matrices(A[s:s + step], B)
        i, j = np.nonzero(hit)
        ia.append(i + s)
        ta.append(t[i, j])
        ib.append(j)
        tb.append(u[i, j])
        i, j = np.nonzero(colhit)
        if len(i):
            ia += [i + s, i + s]
            ta += [t0[i, j], t1[i, j]]
            ss = (sx * sx + sy * sy)[0, j]
            rxi, ryi = rx[i, 0], ry[i, 0]
            qxi, qyi = qx[i, j], qy[i, j]
            u0 = -(qxi * sx[0, j] + qyi * sy[0, j]) / ss
            u1 = ((rxi - qxi) * sx[0, j] + (ryi - qyi) * sy[0, j]) / ss
            ib += [j, j]
            tb += [u0, u1]
    return (np.concatenate(ia).astype(int), np.concatenate(ta),
            np.concatenate(ib).astype(int), np.concatenate(tb))


def _pieces(E: np.ndarray, idx: np.ndarray, t: np.ndarray):
    """Cut each edge of E at the given parameters; returns piece start and end points."""
    n = len(E)
    if n == 0:
        return np.empty((0, 2)), np.empty((0, 2))
    t = np.clip(t, 0.0, 1.0)
    all_i = np.concatenate([np.arange(n), np.arange(n), idx])
    all_t = np.concatenate([np.zeros(n), np.ones(n), t])
    order = np.lexsort((all_t, all_i))
    i = all_i[order]
    tt = all_t[order]
    d = E[:, 2:4] - E[:, 0:2]
    length = np.hypot(d[:, 0], d[:, 1])
    same = i[1:] == i[:-1]
    i0 = i[:-1]
    keep = same & ((tt[1:] - tt[:-1]) * length[i0] > TOL * 1e-3)
    i0 = i0[keep]
    ta = tt[:-1][keep][:, None]
    tb = tt[1:][keep][:, None]
    P = E[i0, 0:2] + ta * d[i0]
    Q = E[i0, 0:2] + tb * d[i0]
    return P, Q


def meets(a: Shape, b: Shape) -> bool:
    """Whether two shapes share at least one point."""
    if a is None or b is None or not _boxes_meet(a.bbox, b.bbox):
        return False
    ea = _near(a.edges, b.bbox)
    eb = _near(b.edges, a.bbox)
    if edges_meet(ea, eb):
        return True
    if b.polygonal:
        ins, on = locate(a.anchors, b.edges)
        if (ins | on).any():
            return True
    if a.polygonal:
        ins, on = locate(b.anchors, a.edges)
        if (ins | on).any():
            return True
    if len(a.edges) == 0 or len(b.edges) == 0:
        # a degenerate line reduced to points: compare points with the other's edges
        pts = a.anchors if len(a.edges) == 0 else b.anchors
        other = b.edges if len(a.edges) == 0 else a.edges
        return bool(locate(pts, other)[1].any()) if len(other) else False
    return False


def _edges_area(edges: np.ndarray) -> float:
    """Area enclosed by oriented polygon edges (holes run clockwise, so they subtract)."""
    if len(edges) == 0:
        return 0.0
    ox, oy = edges[0, 0], edges[0, 1]
    return 0.5 * float(np.sum((edges[:, 0] - ox) * (edges[:, 3] - oy) - (edges[:, 2] - ox) * (edges[:, 1] - oy)))


def _covered_area(f: Shape, zones: list) -> float:
    """Area of polygon f inside the union of polygons ``zones``."""
    bb = f.bbox
    zones = [z for z in zones if z is not None and z.polygonal and _boxes_meet(bb, z.bbox)]
    if not zones or not f.polygonal:
        return 0.0
    sets = [f.edges] + [_near(z.edges, bb) for z in zones]
    ray = [f.edges] + [_ray_edges(z.edges, bb) for z in zones]
    if all(len(e) == 0 for e in sets[1:]):
        # no zone boundary comes near f: each zone holds all of f or none of it
        probe = f.anchors[:1]
        if any(locate(probe, ray[j])[0][0] for j in range(1, len(ray))):
            return _edges_area(f.edges)
        return 0.0
    cuts = [[[], []] for _ in sets]
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            ia, ta, ib, tb = _split_points(sets[i], sets[j])
            cuts[i][0].append(ia)
            cuts[i][1].append(ta)
            cuts[j][0].append(ib)
            cuts[j][1].append(tb)
    ox, oy = bb[0], bb[1]
    total = 0.0
    for k, E in enumerate(sets):
        if len(E) == 0:
            continue
        idx = np.concatenate(cuts[k][0]) if cuts[k][0] else np.empty(0, int)
        tt = np.concatenate(cuts[k][1]) if cuts[k][1] else np.empty(0)
        P, Q = _pieces(E, idx, tt)
        if len(P) == 0:
            continue
        M = (P + Q) / 2
        if k > 0:
            # a piece lying on the boundary of an earlier shape is counted there
            dup = np.zeros(len(M), dtype=bool)
            for j in range(k):
                dup |= locate(M, ray[j])[1]
            P, Q, M = P[~dup], Q[~dup], M[~dup]
            if len(P) == 0:
                continue
        d = Q - P
        ln = np.hypot(d[:, 0], d[:, 1])[:, None]
        nrm = np.hstack([-d[:, 1:2], d[:, 0:1]]) / ln
        left = M + PROBE * nrm
        if len(ray) == 2:
            # one zone: a piece's right side lies outside its own polygon, so the piece bounds
            # the intersection exactly when its left side lies inside the other polygon
            sign = locate(left, ray[1 - k], boundary=False)[0].astype(float)
        else:
            right = M - PROBE * nrm
            probes = np.vstack([left, right])
            in_f = locate(probes, ray[0], boundary=False)[0]
            in_z = np.zeros(len(probes), dtype=bool)
            for j in range(1, len(ray)):
                in_z |= locate(probes, ray[j], boundary=False)[0]
            member = in_f & in_z
            ml, mr = member[: len(M)], member[len(M):]
            sign = ml.astype(float) - mr.astype(float)
        if not sign.any():
            continue
        cross = (P[:, 0] - ox) * (Q[:, 1] - oy) - (Q[:, 0] - ox) * (P[:, 1] - oy)
        total += 0.5 * float(np.dot(sign, cross))
    return max(total, 0.0)


def _inside_length(line: Shape, poly: Shape) -> float:
    """Length of a line lying in a closed polygon."""
    E = _near(line.edges, poly.bbox)
    if len(E) == 0:
        return 0.0
    Z = _near(poly.edges, line.bbox)
    if len(Z) == 0:
        # no boundary near the line: it lies wholly inside or wholly outside
        if locate(line.anchors[:1], poly.edges)[0][0]:
            d = line.edges[:, 2:4] - line.edges[:, 0:2]
            return float(np.hypot(d[:, 0], d[:, 1]).sum())
        return 0.0
    idx, t, _, _ = _split_points(E, Z)
    P, Q = _pieces(E, idx, t)
    if len(P) == 0:
        return 0.0
    ins, on = locate((P + Q) / 2, poly.edges)
    d = Q - P
    return float(np.hypot(d[:, 0], d[:, 1])[ins | on].sum())


def measure(a: Shape, b: Shape) -> float:
    """Shared area of two polygons, or length of line ``a`` inside polygon ``b``."""
    if a is None or b is None or not _boxes_meet(a.bbox, b.bbox) or not b.polygonal:
        return 0.0
    if a.polygonal:
        return _covered_area(a, [b])
    return _inside_length(a, b)


def shares_interior(a: Shape, b: Shape) -> bool:
    """Whether polygon ``b`` shares interior with polygon ``a`` (positive area), or with line
    ``a`` (positive length along or inside it). A vertex of one strictly inside the other
    settles it at once; otherwise the exact measure decides."""
    if a is not None and b is not None and a.polygonal and b.polygonal and np.array_equal(a.edges, b.edges):
        return abs(_edges_area(a.edges)) > AREA_EPS
    if not meets(a, b) or not b.polygonal:
        return False
    if locate(_vertices(a), b.edges)[0].any():
        return True
    if a.polygonal and locate(_vertices(b), a.edges)[0].any():
        return True
    return measure(a, b) > AREA_EPS


def _point_seg_min(P: np.ndarray, E: np.ndarray) -> float:
    if len(P) == 0 or len(E) == 0:
        return np.inf
    x1, y1 = E[:, 0], E[:, 1]
    dx, dy = E[:, 2] - x1, E[:, 3] - y1
    ll = np.where(dx * dx + dy * dy == 0, 1.0, dx * dx + dy * dy)
    best = np.inf
    step = max(1, CHUNK // len(E))
    for s in range(0, len(P), step):
        ex = P[s:s + step, 0:1] - x1
        ey = P[s:s + step, 1:2] - y1
        tt = np.clip((ex * dx + ey * dy) / ll, 0.0, 1.0)
        best = min(best, float(np.sqrt(((ex - tt * dx) ** 2 + (ey - tt * dy) ** 2).min())))
    return best


def _vertices(s: Shape) -> np.ndarray:
    if len(s.edges) == 0:
        return s.anchors
    return np.unique(np.vstack([s.edges[:, 0:2], s.edges[:, 2:4], s.anchors]), axis=0)


def distance(a: Shape, b: Shape) -> float:
    """Least Euclidean distance between two shapes; 0 when they meet."""
    if a is None or b is None:
        return np.nan
    if meets(a, b):
        return 0.0
    va, vb = _vertices(a), _vertices(b)
    d = min(_point_seg_min(va, b.edges), _point_seg_min(vb, a.edges))
    if not np.isfinite(d):
        diff = va[:, None, :] - vb[None, :, :]
        d = float(np.sqrt((diff ** 2).sum(-1)).min())
    return d


# ---------------------------------------------------------------------------------------
# Arrow adapters: decoded geometry arrives as list<list<list<list<double>>>>
# (part, ring, vertex, [x, y]); a line part is a single ring.
# ---------------------------------------------------------------------------------------


def _offsets(arr) -> np.ndarray:
    return np.asarray(arr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)


def shapes_from_arrow(coords: pa.Array, polygonal) -> list:
    """One Shape (or None for a null or empty geometry) per row of a coordinates column."""
    if isinstance(coords, pa.ChunkedArray):
        coords = coords.combine_chunks()
    n = len(coords)
    out = [None] * n
    if n == 0:
        return out
    poly = np.broadcast_to(np.asarray(polygonal, dtype=bool), (n,))
    nulls = coords.is_null().to_numpy(zero_copy_only=False)
    o1 = _offsets(coords)
    l2 = coords.values
    o2 = _offsets(l2)
    l3 = l2.values
    o3 = _offsets(l3)
    l4 = l3.values
    o4 = _offsets(l4)
    vals = l4.values.to_numpy(zero_copy_only=False)
    starts = o4[:-1]
    if len(starts):
        xy = np.column_stack([vals[starts], vals[np.minimum(starts + 1, len(vals) - 1)]])
    else:
        xy = np.empty((0, 2))
    for i in range(n):
        if nulls[i]:
            continue
        rings, shells = [], []
        for p in range(o1[i], o1[i + 1]):
            for r in range(o2[p], o2[p + 1]):
                rings.append(xy[o3[r]:o3[r + 1]])
                shells.append(r == o2[p])
        if rings:
            out[i] = make_shape(rings, shells, bool(poly[i]))
    return out


def cell_sides(s: Shape, cell: float):
    """(cx, cy, side) of all grid cells under the shape's box. side is 1 where the whole cell lies inside
    the shape, -1 where the cell and the shape are apart, and 0 where an edge comes near or crosses it."""
    x0, y0, x1, y1 = (int(np.floor(v / cell)) for v in s.bbox)
    side = np.full((y1 - y0 + 1, x1 - x0 + 1), -1, dtype=np.int8)
    # edges in pieces no longer than a cell, so that the box of each piece covers few cells
    d = s.edges[:, 2:4] - s.edges[:, 0:2]
    pieces = np.maximum(1, np.ceil(np.hypot(d[:, 0], d[:, 1]) / cell)).astype(np.int64)
    i = np.repeat(np.arange(len(pieces)), pieces)
    nth = (np.arange(len(i)) - np.repeat(np.cumsum(pieces) - pieces, pieces))[:, None]
    step = d[i] / pieces[i][:, None]
    a = np.vstack([s.edges[i, 0:2] + nth * step, s.anchors])
    b = np.vstack([s.edges[i, 0:2] + (nth + 1) * step, s.anchors])
    least, most = np.array([x0, y0]), np.array([x1, y1])
    lo = np.clip(np.floor((np.minimum(a, b) - MARGIN) / cell), least, most).astype(np.int64) - least
    hi = np.clip(np.floor((np.maximum(a, b) + MARGIN) / cell), least, most).astype(np.int64) - least
    for dx in range(3):
        for dy in range(3):
            side[np.minimum(lo[:, 1] + dy, hi[:, 1]), np.minimum(lo[:, 0] + dx, hi[:, 0])] = 0
    if s.polygonal:
        # along a row the side only changes at cells near an edge: test the first cell after each
        first = side == -1
        first[:, 1:] &= side[:, :-1] == 0
        r, c = np.nonzero(first)
        middles = np.column_stack([c + x0 + 0.5, r + y0 + 0.5]) * cell
        tested = np.full(side.size, -1, dtype=np.int8)
        tested[np.flatnonzero(first)] = np.where(locate(middles, s.edges, False)[0], 1, -1)
        latest = np.maximum.accumulate(np.where(first.ravel(), np.arange(side.size), 0))
        side = np.where(side == 0, 0, tested[latest].reshape(side.shape)).astype(np.int8)
    cy, cx = np.divmod(np.arange(side.size), side.shape[1])
    return cx + x0, cy + y0, side.ravel()


def cells_of(cell: float):
    """Arrow function of (coordinates, polygonal): the shape's grid cells as (cx, cy, side) structs."""
    def run(coords: pa.Array, polygonal: pa.Array) -> pa.Array:
        nothing = np.empty(0, dtype=np.int64)
        found = [cell_sides(s, cell) if s else (nothing,) * 3
                 for s in shapes_from_arrow(coords, polygonal.to_numpy(zero_copy_only=False))]
        ends = np.cumsum([0] + [len(f[0]) for f in found])
        cx, cy, side = (np.concatenate([nothing, *(f[k] for f in found)]) for k in range(3))
        cells = pa.StructArray.from_arrays([pa.array(cx, pa.int64()), pa.array(cy, pa.int64()), pa.array(side, pa.int8())],
                                           names=["cx", "cy", "side"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)
    return run


def _cached_shapes(batch, coords_col, poly_col, key_col, cache):
    """Shapes for one side of a pair batch. Shapes of a repeated key are built once, from its first row; later
    rows may come without. When the kept ones grow too many, all but the latest are forgotten: rows without
    a shape come right after the one that has it."""
    polys = batch.column(poly_col).to_numpy(zero_copy_only=False)
    if key_col is None:
        return shapes_from_arrow(batch.column(coords_col), polys)
    if sum(len(s.edges) for s in cache.values() if s) > KEPT_EDGES:
        for k in list(cache)[:-1]:
            del cache[k]
    keys = batch.column(key_col).to_pylist()
    first: dict = {}
    for i, k in enumerate(keys):
        if k not in cache:
            first.setdefault(k, i)
    todo = list(first.values())
    if todo:
        sub = batch.column(coords_col).take(pa.array(todo, type=pa.int64()))
        if sub.null_count:
            raise ValueError("the first pair of a shape came without it")
        for i, s in zip(todo, shapes_from_arrow(sub, polys[todo])):
            cache[keys[i]] = s
    return [cache[k] for k in keys]


def start_inside(ls: list, rs: list) -> np.ndarray:
    """For each pair, whether the left shape starts strictly inside the right polygon: one test for all
    left shapes of a polygon."""
    out = np.zeros(len(ls), dtype=bool)
    by_zone: dict = {}
    for i, (a, b) in enumerate(zip(ls, rs)):
        if a is not None and b is not None and b.polygonal:
            by_zone.setdefault(id(b), []).append(i)
    for found in by_zone.values():
        out[found] = locate(np.array([ls[i].anchors[0] for i in found]), rs[found[0]].edges)[0]
    return out


def _answers(ls: list, rs: list, mode: str) -> tuple[np.ndarray, np.ndarray]:
    """(whether the pair meets, its measure) for each pair of shapes."""
    n = len(ls)
    met, val = np.zeros(n, dtype=bool), np.full(n, np.nan)
    if mode != "distance":
        met = start_inside(ls, rs)
    for i, (a, b) in enumerate(zip(ls, rs)):
        if mode == "distance":
            val[i] = distance(a, b)
            met[i] = val[i] == 0.0
        elif mode == "overlaps":
            val[i] = 1.0 if met[i] or shares_interior(a, b) else 0.0
            met[i] = met[i] or val[i] == 1.0 or meets(a, b)
        else:
            met[i] = met[i] or meets(a, b)
            if mode == "measure" and met[i]:
                val[i] = measure(a, b)
    return met, val


def pair_batches(batches, mode, left, right, right_key, keep_only, inside=None):
    """mapInArrow body: per candidate pair, ``_meets`` and ``_measure``.

    ``left`` and ``right`` are (coordinates column, polygonal column). mode is ``meets``
    (measure unset), ``overlaps``, ``measure`` (shared area or inside length of meeting pairs)
    or ``distance``. ``keep_only`` drops non-meeting pairs (or, for distance, pairs farther
    than the given bound). ``inside`` names the column that tells which pairs are known to have
    the left shape inside the right one; they come without shapes. These columns are not passed on.
    """
    cache = {}
    drop = {left[0], left[1], right[0], right[1], inside}
    for batch in batches:
        met = batch.column(inside).to_numpy(zero_copy_only=False).astype(bool) if inside else np.zeros(batch.num_rows, dtype=bool)
        val = np.where(met & (mode == "overlaps"), 1.0, np.nan)
        todo = np.flatnonzero(~met)
        if len(todo):
            rows = batch.take(pa.array(todo)) if inside else batch
            ls = shapes_from_arrow(rows.column(left[0]), rows.column(left[1]).to_numpy(zero_copy_only=False))
            met[todo], val[todo] = _answers(ls, _cached_shapes(rows, right[0], right[1], right_key, cache), mode)
        names = [f for f in batch.schema.names if f not in drop]
        cols = [batch.column(f) for f in names]
        out = pa.RecordBatch.from_arrays(
            cols + [pa.array(met), pa.array(val)], names=names + ["_meets", "_measure"])
        if keep_only is not None:
            if mode == "distance":
                mask = ~np.isnan(val) & (val <= keep_only)
            else:
                mask = met
            out = out.filter(pa.array(mask))
        yield out
