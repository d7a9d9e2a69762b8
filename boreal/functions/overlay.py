"""Overlays of polygon layers inside Spark tasks: clipped shapes, and land covered at least once.

Every edge is cut where another meets it, and pieces that coincide become one. A piece bounds the
region that all layers cover if the region lies on exactly one side of it. Whether a layer covers a
point is told by its winding number: with all shells running counter-clockwise and holes clockwise,
the edges of a whole layer give the number of its polygons at the point, so a layer of many
overlapping polygons costs no more than one polygon with as many edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from . import kernels as K

SNAP = 4e-6  # metres: ends of pieces closer than this are one corner
FEW_EDGES = 80  # compared with each other in one box
SMALLEST_BOX = 1.0  # metres: not quartered further


def _corners(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(corner number of each point, corners): points are told apart by gaps in x, in y, and in x again."""
    group = np.zeros(len(points), dtype=np.int64)
    for axis in (0, 1, 0):
        order = np.lexsort((points[:, axis], group))
        gap = (np.diff(points[order, axis]) > SNAP) | (np.diff(group[order]) > 0)
        group[order] = np.concatenate([[0], np.cumsum(gap)])
    _, first, number = np.unique(group, return_index=True, return_inverse=True)
    return number, points[first]


def _winding(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How often the edges run around each point, none of which lies on an edge."""
    out = np.zeros(len(points), dtype=np.int64)
    if len(points) == 0 or len(edges) == 0:
        return out
    edges = K._ray_edges(edges, (*points.min(axis=0), *points.max(axis=0)))
    x1, y1, x2, y2 = edges.T
    slope = (x2 - x1) / np.where(y2 == y1, 1.0, y2 - y1)
    step = max(1, K.CHUNK // max(1, len(edges)))
    for s in range(0, len(points), step):
        px, py = points[s:s + step, 0:1], points[s:s + step, 1:2]
        up, down = (y1 <= py) & (y2 > py), (y2 <= py) & (y1 > py)
        right = px < x1 + (py - y1) * slope
        out[s:s + step] = (up & right).sum(axis=1) - (down & right).sum(axis=1)
    return out


def region(layers: list[np.ndarray], box) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, corners) of the pieces that bound the region covered by every layer, with the
    region on their left. Starts and ends are corner numbers. The region must lie within ``box``."""
    edges = np.vstack([K._near(e, box) for e in layers])
    at, t, _, _ = K._split_points(edges, edges)
    p, q = K._pieces(edges, at, t)
    number, corners = _corners(np.vstack([p, q]))
    a, b = number[:len(p)], number[len(p):]
    pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)])[a != b], axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    d = corners[b] - corners[a]
    side = K.PROBE * np.column_stack([-d[:, 1], d[:, 0]]) / np.hypot(d[:, 0], d[:, 1])[:, None]
    middle = (corners[a] + corners[b]) / 2
    probes = np.vstack([middle + side, middle - side])
    inside = np.all([_winding(probes, e) > 0 for e in layers], axis=0)
    left, right = inside[:len(a)], inside[len(a):]
    keep = left != right
    turned = right[keep]
    a, b = a[keep], b[keep]
    return np.where(turned, b, a), np.where(turned, a, b), corners


def region_area(starts: np.ndarray, ends: np.ndarray, corners: np.ndarray) -> float:
    return K._edges_area(np.hstack([corners[starts], corners[ends]]))


def rings(starts: np.ndarray, ends: np.ndarray, corners: np.ndarray) -> list[np.ndarray]:
    """Closed simple rings made of a region's pieces. Where several pieces leave a corner, the one
    next to the region's inside follows, and a ring that comes back to a corner ends there; so parts that
    touch stay apart, and a hole that touches its shell stays a hole."""
    leaving: dict[int, list[int]] = {}
    for a, b in zip(starts.tolist(), ends.tolist()):
        leaving.setdefault(a, []).append(b)

    def following(a: int, b: int) -> int:
        choices = leaving[b]
        if len(choices) == 1:
            return choices.pop()
        back = np.arctan2(*(corners[a] - corners[b])[::-1])
        angles = [np.arctan2(*(corners[c] - corners[b])[::-1]) for c in choices]
        return choices.pop(int(np.argmin([(back - g - 1e-12) % (2 * np.pi) for g in angles])))
    out = []
    for first in list(leaving):
        while leaving[first]:
            path, place = [first], {first: 0}
            at = leaving[first].pop()
            while True:
                if at in place:
                    k = place[at]
                    out.append(corners[path[k:] + [at]])
                    for c in path[k + 1:]:
                        del place[c]
                    del path[k + 1:]
                    if k == 0 and not leaving[first]:
                        break
                    if k == 0:
                        at = leaving[first].pop()
                        continue
                else:
                    place[at] = len(path)
                    path.append(at)
                if not leaving.get(at):
                    break
                at = following(path[-2] if len(path) > 1 else at, at)
    return out


def assemble(loops: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Parts, each a shell and its holes, from rings with their inside on the left."""
    sized = [(K._twice_signed_area(r) / 2, r) for r in loops]
    shells = sorted([(a, [r]) for a, r in sized if a > K.AREA_EPS], key=lambda s: s[0])
    for a, hole in sized:
        if a < -K.AREA_EPS:
            k = int(np.argmax(np.abs(np.diff(hole, axis=0)).max(axis=1)))
            d = hole[k + 1] - hole[k]
            near = (hole[k] + hole[k + 1]) / 2 + K.PROBE * np.array([-d[1], d[0]]) / np.hypot(*d)
            for _, part in shells:  # the smallest shell around it
                if _winding(near[None, :], np.hstack([part[0][:-1], part[0][1:]]))[0]:
                    part.append(hole)
                    break
    return [part for _, part in reversed(shells)]


def clip_polygon(f: K.Shape, z: K.Shape) -> list | bool:
    """The parts that two polygons share; True for the whole of ``f``, and an empty list for none."""
    if not K._boxes_meet(f.bbox, z.bbox):
        return []
    if len(K._near(z.edges, f.bbox)) == 0:
        return bool(K.locate(f.anchors[:1], z.edges)[0][0]) or []
    box = (max(f.bbox[0], z.bbox[0]), max(f.bbox[1], z.bbox[1]), min(f.bbox[2], z.bbox[2]), min(f.bbox[3], z.bbox[3]))
    return assemble(rings(*region([f.edges, z.edges], box)))


def clip_line(f: K.Shape, z: K.Shape) -> list | bool:
    """The parts of a line inside or on the edge of a polygon, as in :func:`clip_polygon`."""
    near = K._near(z.edges, f.bbox)
    if len(near) == 0:
        return bool(K.locate(f.anchors[:1], z.edges)[0][0]) or []
    at, t, _, _ = K._split_points(f.edges, near)
    p, q = K._pieces(f.edges, at, t)
    inside = np.logical_or(*K.locate((p + q) / 2, z.edges))
    joined = np.concatenate([[False], inside[:-1] & (np.abs(p[1:] - q[:-1]).max(axis=1) <= K.TOL)]) if len(p) else inside
    parts: list[list] = []
    for k in np.flatnonzero(inside):
        if not joined[k]:
            parts.append([p[k]])
        parts[-1].append(q[k])
    return [[np.array(part)] for part in parts]


def clip_batches(batches, left, right, right_key):
    """mapInArrow body: for each candidate pair, the left shape clipped to the right polygon, as
    coordinates in ``_clip``. Pairs that share no area, or for lines no length, are dropped."""
    cache: dict = {}
    for batch in batches:
        own = batch.column(left[0])
        ls = K.shapes_from_arrow(own, batch.column(left[1]).to_numpy(zero_copy_only=False))
        rs = K._cached_shapes(batch, right[0], right[1], right_key, cache)
        found = [(clip_polygon if a.polygonal else clip_line)(a, b) if a and b and b.polygonal else [] for a, b in zip(ls, rs)]
        clips = [own[i].as_py() if c is True else [[r.tolist() for r in part] for part in c] for i, c in enumerate(found)]
        names = [f for f in batch.schema.names if f not in (*left, *right)]
        out = pa.RecordBatch.from_arrays([batch.column(f) for f in names] + [pa.array(clips, own.type)], names=names + ["_clip"])
        yield out.filter(pa.array([bool(c) for c in clips]))


def cut_to_box(edges: np.ndarray, of: np.ndarray, box) -> tuple[np.ndarray, np.ndarray]:
    """The edges that tell which polygons (``of``, a number for each edge) hold a point of the box, counted from
    its left side: those within it, and for what lies further left, edges down the left side. Land is left of an edge.
    Level edges and those on the right side change no count and are left out."""
    x0, y0, x1, y1 = box
    ax, ay, bx, by = edges.T
    near = (ay != by) & (np.minimum(ay, by) < y1) & (np.maximum(ay, by) > y0) & (np.minimum(ax, bx) < x1)
    ax, ay, bx, by = edges[near].T
    of, slope = of[near], (bx - ax) / (by - ay)

    def at_height(x, y):
        c = np.clip(y, y0, y1)
        return np.where(c == y, x, ax + (c - ay) * slope), c
    (px, py), (qx, qy) = at_height(ax, ay), at_height(bx, by)
    low, high = np.minimum(py, qy), np.maximum(py, qy)

    def height_at(x):
        return np.clip(py + (x - px) / np.where(slope == 0, 1.0, slope), low, high)
    left, right = height_at(x0), height_at(x1)
    beside, within = (np.minimum(px, qx) < x0) | (np.maximum(px, qx) <= x0), (np.maximum(px, qx) > x0) & (np.minimum(px, qx) < x1)
    inner = np.column_stack([np.clip(px, x0, x1), np.where(px < x0, left, np.where(px > x1, right, py)),
                             np.clip(qx, x0, x1), np.where(qx < x0, left, np.where(qx > x1, right, qy))])
    within &= inner[:, 1] != inner[:, 3]
    # along the left side, a polygon's ups and downs cancel out
    y = np.concatenate([np.where(px > x0, left, py)[beside], np.where(qx > x0, left, qy)[beside]])
    step, owner = np.repeat([-1, 1], len(y) // 2), np.tile(of[beside], 2)
    order = np.lexsort((y, owner))
    y, owner, step = y[order], owner[order], step[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(y) != 0) | (np.diff(owner) != 0)])[:len(y)])
    step = np.add.reduceat(step, first) if len(y) else step
    y, owner, step = (c[step != 0] for c in (y[first], owner[first], step))
    count = np.cumsum(step)
    k = np.flatnonzero(count)
    k = np.repeat(k, np.abs(count[k]))
    down = count[k] > 0
    side = np.column_stack([np.full(len(k), x0), np.where(down, y[k + 1], y[k]), np.full(len(k), x0), np.where(down, y[k], y[k + 1])])
    return np.vstack([inner[within], side]), np.concatenate([of[within], owner[k]])


def _shared_in_box(zone: np.ndarray, cover: np.ndarray, box) -> float:
    """Area in a box of what lies in both layers, from edges as :func:`cut_to_box` gives them."""
    return float(_shared_by_group(zone, cover, np.ones((1, len(cover)), bool), box)[0])


def _shared_by_group(zone: np.ndarray, cover: np.ndarray, groups: np.ndarray, box) -> np.ndarray:
    """The area of :func:`_shared_in_box` for each group of the cover's edges, a row of ``groups`` each. Between the
    heights of all corners and crossings no edges cross, so the width at half the height tells each band's area."""
    edges = np.vstack([zone, cover]) - np.tile(box[:2], 2)
    ax, ay, bx, by = edges.T
    low, high, slope = np.minimum(ay, by), np.maximum(ay, by), (bx - ax) / (by - ay)
    start = ax - ay * slope
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = (start - start[:, None]) / (slope[:, None] - slope)
    heights = np.unique(np.concatenate([low, high, cross[(cross > np.maximum(low, low[:, None])) & (cross < np.minimum(high, high[:, None]))]]))
    middle, tall, wide = (heights[1:] + heights[:-1]) / 2, np.diff(heights), box[2] - box[0]
    turn, of_zone, area = np.where(ay > by, 1, -1), np.arange(len(edges)) < len(zone), np.zeros(len(groups))
    groups = np.hstack([np.zeros((len(groups), len(zone)), bool), groups])
    rows = max(1, K.CHUNK // len(edges))
    for s in range(0, len(middle), rows):
        m = middle[s:s + rows, None]
        x = np.where((low < m) & (m < high), np.clip(start + slope * m, 0.0, wide), np.inf)
        order = np.argsort(x, axis=1)
        x = np.take_along_axis(x, order, axis=1)
        turns = np.where(np.isfinite(x), turn[order], 0)
        x = np.column_stack([np.minimum(x, wide), np.full(len(x), wide)])
        part = np.diff(x, axis=1) * (np.cumsum(turns * of_zone[order], axis=1) > 0) * tall[s:s + rows, None]
        for g, members in enumerate(groups):
            area[g] += part[np.cumsum(turns * members[order], axis=1) > 0].sum()
    return area


def _holders(edges: np.ndarray, of: np.ndarray, box) -> np.ndarray:
    """The polygons that hold the whole box: those with an edge down all of its left side, and none within."""
    x0, y0, _, y1 = box
    within = np.maximum(edges[:, 0], edges[:, 2]) > x0
    whole = of[~within & (edges[:, 1] == y1) & (edges[:, 3] == y0)]
    return whole[~np.isin(whole, of[within])] if len(whole) else whole


def covered_area(zone: np.ndarray, cover: np.ndarray, of: np.ndarray, box) -> float:
    """Area in a box of the zone's land that at least one polygon of the cover holds; ``of`` numbers the polygon of
    each of its edges."""
    return float(covered_by_group(zone, cover, of, np.ones((1, of.max(initial=0) + 1), bool), box)[0])


def covered_by_group(zone: np.ndarray, cover: np.ndarray, of: np.ndarray, groups: np.ndarray, box) -> np.ndarray:
    """The area of :func:`covered_area` for each group of the cover's polygons; a row of ``groups`` tells which belong
    to it. A box with many edges is quartered, and groups of which a polygon holds it wholly are settled at
    once; so the deeper the cover, the fewer of its edges are compared. Edges are cut once for all groups."""
    found = np.zeros(len(groups))
    zone, _ = cut_to_box(zone, np.zeros(len(zone), int), box)
    if len(zone) == 0:
        return found
    cover, of = cut_to_box(cover, of, box)
    x0, y0, x1, y1 = box
    held = groups[:, _holders(cover, of, box)].any(axis=1)
    if held.any():
        one = np.zeros(len(zone), int)
        # the zone's own land, once where its parts overlap
        found[held] = ((x1 - x0) * (y1 - y0) if len(_holders(zone, one, box))
                       else covered_area(np.array([[x0, y1, x0, y0]]), zone, one, box))
    members, alike = groups[:, of], {}
    for g in np.flatnonzero(~held & members.any(axis=1)):
        alike.setdefault(members[g].tobytes(), []).append(g)
    if not alike:
        return found
    first = [same[0] for same in alike.values()]
    used = members[first].any(axis=0)
    cover, of, members = cover[used], of[used], members[first][:, used]
    if len(zone) + len(cover) <= FEW_EDGES or max(x1 - x0, y1 - y0) < SMALLEST_BOX:
        areas = [_shared_in_box(zone, cover, box)] if len(first) == 1 else _shared_by_group(zone, cover, members, box)
    else:
        x, y = (x0 + x1) / 2, (y0 + y1) / 2
        areas = sum(covered_by_group(zone, cover, of, groups[first], b)
                    for b in ((x0, y0, x, y), (x, y0, x1, y), (x0, y, x, y1), (x, y, x1, y1)))
    for same, area in zip(alike.values(), areas):
        found[same] = area
    return found


def tile_pieces(batches):
    """mapInArrow body: each shape cut to its tile, with its other columns."""
    for batch in batches:
        size = batch["size"].to_numpy()
        x, y = batch["tx"].to_numpy() * size, batch["ty"].to_numpy() * size
        pieces = [cut_to_box(f.edges, np.zeros(len(f.edges), int), box)[0].ravel()
                  for f, box in zip(K.shapes_from_arrow(batch["coords"], True), zip(x, y, x + size, y + size))]
        names = [c for c in batch.schema.names if c not in ("size", "coords")]
        out = pa.RecordBatch.from_arrays([batch[c] for c in names] + [pa.array(pieces, pa.list_(pa.float64()))], names=names + ["edges"])
        yield out.filter(pa.array([len(p) > 0 for p in pieces], pa.bool_()))


def covered_in_tile(zones: pa.Table, cover: pa.Table, cell: float, united: bool = False) -> pa.Table:
    """The area of each zone's land in a tile that at least one of the covering pieces holds, with the
    zone's key and group. Pieces of the zone's own ``owner`` don't count. ``united`` zones are one."""
    def edges(column) -> tuple[np.ndarray, np.ndarray]:
        column = column.combine_chunks()
        return (np.asarray(column.flatten(), dtype=float).reshape(-1, 4),
                np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()) // 4))
    keys, names, found = [], [], []
    if cover.num_rows and zones.num_rows:
        (over, of), (land, zone_of) = edges(cover["edges"]), edges(zones["edges"])
        (tx, ty), size = _tile(zones, cell)
        tile = (tx * size, ty * size, (tx + 1) * size, (ty + 1) * size)
        ends, numbers = np.searchsorted(zone_of, np.arange(zones.num_rows + 1)), np.arange(zones.num_rows)
        grouped = "groups" in zones.column_names
        of_zone, of_cover = ([set(g or ()) for g in t["groups"].to_pylist()] if grouped else [{None}] * t.num_rows for t in (zones, cover))
        # zones measured together, with the groups they are measured for
        parts: dict = {}
        if united:
            for g in sorted(set().union(*of_zone), key=str):
                parts.setdefault(tuple(i for i in numbers if g in of_zone[i]), []).append(g)
        else:
            parts = {(i,): sorted(of_zone[i], key=str) for i in numbers}
        owner_of = np.array(cover["owner"].to_pylist(), dtype=object) if "owner" in zones.column_names else None
        members: dict = {}
        for some, groups in parts.items():
            zone, box = land[np.isin(zone_of, some)] if united else land[ends[some[0]]:ends[some[0] + 1]], tile
            if not united:
                # up to the tile's right side if the zone goes on there, as edges on that side are left out
                closed = abs((zone[:, 3] - zone[:, 1]).sum()) < K.PROBE * 1e-3
                box = (zone[:, [0, 2]].min(), zone[:, [1, 3]].min(), zone[:, [0, 2]].max() if closed else tile[2], zone[:, [1, 3]].max())
            held = members.setdefault(tuple(groups), np.array([[g in have for have in of_cover] for g in groups], bool).reshape(len(groups), -1))
            if owner_of is not None:
                held = held & (owner_of != zones["owner"][some[0]].as_py())
            keys += [some[0]] * len(groups)
            names += groups
            found += covered_by_group(zone, over, of, held, box).tolist()
    group = {"group": pa.array(names, pa.string())} if "groups" in zones.column_names else {}
    return pa.table({"key": zones["key"].take(pa.array(keys, pa.int64()))} | group | {"area": pa.array(found, pa.float64())})


def _boxes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in ("x0", "y0", "x1", "y1")])


def _own_pairs(left: np.ndarray, right: np.ndarray, tile, size: float):
    """Blocks of (i, j), the pairs of boxes that meet with the lower-left corner of what they share in this tile."""
    step = max(1, K.CHUNK // max(1, len(right)))
    for s in range(0, len(left), step):
        l = left[s:s + step, None]
        low, high = np.maximum(l[..., :2], right[:, :2]), np.minimum(l[..., 2:], right[:, 2:])
        i, j = np.nonzero(((low <= high) & (np.floor(low / size) == tile)).all(axis=2))
        yield i + s, j


def _tile(table: pa.Table, cell: float):
    return np.array([table["tx"][0].as_py(), table["ty"][0].as_py()]), cell / table["parts"][0].as_py()


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nth range, number) of all numbers in ranges that start at ``first`` and have ``count`` numbers."""
    nth = np.repeat(np.arange(len(count)), count)
    return nth, np.arange(len(nth)) + np.repeat(first - np.cumsum(count) + count, count)


def _blocks(count: np.ndarray):
    """Slices of ``count`` that add up to about CHUNK each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(count) // K.CHUNK)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(count)]) if b > a)


class Layer:
    """The edges of many shapes in one array, to test many pairs at once."""

    def __init__(self, shapes: list[K.Shape]):
        self.edges = np.vstack([np.empty((0, 4)), *(s.edges for s in shapes)])
        self.count = np.array([len(s.edges) for s in shapes], int)
        self.first = np.cumsum(self.count) - self.count
        self.box = np.array([s.bbox for s in shapes]).reshape(-1, 4)

    def near(self, i: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(nth pair, edge) of the edges of shapes ``i`` that come near the pair's box."""
        nth, e = _ranges(self.first[i], self.count[i])
        (ax, ay, bx, by), (x0, y0, x1, y1) = self.edges[e].T, boxes[nth].T
        keep = ((np.maximum(ax, bx) >= x0 - K.TOL) & (np.minimum(ax, bx) <= x1 + K.TOL)
                & (np.maximum(ay, by) >= y0 - K.TOL) & (np.minimum(ay, by) <= y1 + K.TOL))
        return nth[keep], e[keep]


def _corner_inside(a: Layer, b: Layer, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each pair of polygons, whether a corner of ``a[i]`` lies inside ``b[j]`` and not on its border."""
    out = np.zeros(len(i), bool)
    pair, e = _ranges(a.first[i], a.count[i])
    at, box = a.edges[e, :2], b.box[j[pair]]
    keep = ((at >= box[:, :2]) & (at <= box[:, 2:])).all(axis=1)
    pair, at = pair[keep], at[keep]
    of = j[pair]
    for s in _blocks(b.count[of]):
        p, e = _ranges(b.first[of[s]], b.count[of[s]])
        px, py = at[s][p].T
        x1, y1, x2, y2 = b.edges[e].T
        across = np.flatnonzero((y1 > py) != (y2 > py))
        right = px[across] < x1[across] + (py[across] - y1[across]) * (x2[across] - x1[across]) / (y2[across] - y1[across])
        inside = np.bincount(p[across[right]], minlength=len(of[s])) % 2 == 1
        # a corner on the border is not inside
        test = inside[p]
        px, py, x1, y1, x2, y2, p = (c[test] for c in (px, py, x1, y1, x2, y2, p))
        dx, dy = x2 - x1, y2 - y1
        t = np.clip(((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy), 0.0, 1.0)
        inside[p[(px - x1 - t * dx) ** 2 + (py - y1 - t * dy) ** 2 <= K.TOL ** 2]] = False
        out[pair[s][inside]] = True
    return out


def _beside(edge: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether an edge lies clearly on one side of the line through another."""
    (ax, ay, bx, by), (cx, cy, dx, dy) = edge.T, other.T
    ux, uy = dx - cx, dy - cy
    near = 2 * K.TOL * np.hypot(ux, uy)
    p, q = ux * (ay - cy) - uy * (ax - cx), ux * (by - cy) - uy * (bx - cx)
    return ((p > near) & (q > near)) | ((p < -near) & (q < -near))


def _borders_near(a: Layer, b: Layer, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each pair, whether an edge of ``a[i]`` may meet one of ``b[j]``; False is certain."""
    out = np.zeros(len(i), bool)
    (pair, e), (other, f) = a.near(i, b.box[j]), b.near(j, a.box[i])
    count = np.bincount(other, minlength=len(i))
    first = np.cumsum(count) - count
    for s in _blocks(count[pair]):
        p, g = _ranges(first[pair[s]], count[pair[s]])
        (ax, ay, bx, by), (cx, cy, dx, dy) = a.edges[e[s][p]].T, b.edges[f[g]].T
        meet = ((np.maximum(ax, bx) >= np.minimum(cx, dx) - K.TOL) & (np.maximum(cx, dx) >= np.minimum(ax, bx) - K.TOL)
                & (np.maximum(ay, by) >= np.minimum(cy, dy) - K.TOL) & (np.maximum(cy, dy) >= np.minimum(ay, by) - K.TOL))
        p, one, two = p[meet], a.edges[e[s][p[meet]]], b.edges[f[g[meet]]]
        out[pair[s][p[~_beside(one, two) & ~_beside(two, one)]]] = True
    return out


def _overlaps(ls: list, rs: list, left: Layer, right: Layer, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`kernels._answers` tells of pairs of polygons in mode 'overlaps'. Corners inside the other
    polygon settle most pairs, all in few steps; only borders that come near each other without are tested by pair."""
    met = _corner_inside(left, right, i, j)
    rest = np.flatnonzero(~met)
    met[rest] = _corner_inside(right, left, j[rest], i[rest])
    value, rest = np.where(met, 1.0, 0.0), np.flatnonzero(~met)
    rest = rest[_borders_near(left, right, i[rest], j[rest])]
    met[rest], value[rest] = K._answers([ls[k] for k in i[rest]], [rs[k] for k in j[rest]], "overlaps")
    return met, value


def pairs_in_tile(left: pa.Table, right: pa.Table, mode: str, cell: float) -> pa.Table:
    """The pairs of a tile that meet, with their measure as in :func:`kernels.pair_batches`. Shapes with an ``owner``
    aren't paired with those of the same one."""
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if left.num_rows and right.num_rows:
        ls, rs = (K.shapes_from_arrow(t["coords"], t["polygonal"].to_numpy()) for t in (left, right))
        together = mode == "overlaps" and all(s is not None and s.polygonal for s in ls + rs)
        layers = (Layer(ls), Layer(rs)) if together else ()
        owners: dict = {}
        lo, ro = (np.array([owners.setdefault(o, len(owners)) for o in t["owner"].to_pylist()]) if "owner" in t.column_names else None
                  for t in (left, right))
        for i, j in _own_pairs(_boxes(left), _boxes(right), *_tile(left, cell)):
            if lo is not None:
                i, j = i[lo[i] != ro[j]], j[lo[i] != ro[j]]
            met, value = _overlaps(ls, rs, *layers, i, j) if together else K._answers([ls[k] for k in i], [rs[k] for k in j], mode)
            found.append((i[met], j[met], value[met]))
    i, j, value = (np.concatenate(c) for c in zip(*found))
    return pa.table({"left_key": left["key"].take(pa.array(i)), "right_key": right["key"].take(pa.array(j)), "measure": value})


def links_in_tile(shapes: pa.Table, cell: float) -> pa.Table:
    """(src, dst): enough pairs of shapes that meet to connect all that are connected by a tile's pairs. Shapes
    already connected are not tested again."""
    found, group = [], np.arange(shapes.num_rows)
    made, boxes = K.shapes_from_arrow(shapes["coords"], shapes["polygonal"].to_numpy()), _boxes(shapes)
    for i, j in _own_pairs(boxes, boxes, *_tile(shapes, cell)):
        for a, b in zip(i[i < j].tolist(), j[i < j].tolist()):
            if group[a] != group[b] and K.meets(made[a], made[b]):
                group[group == group[b]] = group[a]
                found.append((a, b))
    i, j = np.array(found, int).reshape(-1, 2).T
    return pa.table({"src": shapes["key"].take(pa.array(i)), "dst": shapes["key"].take(pa.array(j))})
