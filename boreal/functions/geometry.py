"""Geometry as Spark columns.

A decoded geometry is a struct column::

    struct<kind: string,    -- POLYGON, MULTIPOLYGON, LINESTRING or MULTILINESTRING
           srid: int,
           coords: array<array<array<array<double>>>>,   -- part, ring, vertex, [x, y]
           xmin: double, ymin: double, xmax: double, ymax: double>

Lines are stored as parts holding one ring each. Everything here is a built-in Spark
expression (regular expressions, ``from_json`` and higher-order functions), so decoding,
validation, measures and reprojection run inside the JVM without Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDS_TYPE = "array<array<array<array<double>>>>"
LINE_PARTS_TYPE = "array<array<array<double>>>"
POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")
LINE_KINDS = ("LINESTRING", "MULTILINESTRING")

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _text(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _fault(text: Column, kind: Column, coords: Column, family: str) -> Column:
    t = F.upper(F.trim(text))
    kinds = POLYGON_KINDS if family == "polygon" else LINE_KINDS
    other = LINE_KINDS if family == "polygon" else POLYGON_KINDS
    rings = F.flatten(coords)
    if family == "polygon":
        open_ring = F.exists(rings, lambda r: F.element_at(r, 1) != F.element_at(r, -1))
        too_few = F.exists(rings, lambda r: F.size(r) < 4)
    else:
        open_ring = F.lit(False)
        too_few = F.exists(rings, lambda r: F.size(r) < 2)
    return (
        F.when(text.isNull(), "null")
        .when(t.endswith("EMPTY"), "empty")
        .when(coords.isNull() | ~kind.isin(*(POLYGON_KINDS + LINE_KINDS)), "unparseable")
        .when(kind.isin(*other), "wrong_type")
        .when(~kind.isin(*kinds), "unparseable")
        .when(open_ring, "open_ring")
        .when(too_few, "too_few_points")
    )


def geometry_fault(text, geom, family: str) -> Column:
    """First reason a geometry cannot be used, or null when it is valid.

    ``family`` is ``polygon`` or ``line``. Reasons, in order: null, empty, unparseable,
    wrong_type, open_ring, too_few_points. Repeated vertices and ring direction are not
    faults.
    """
    g = _text(geom)
    return _fault(_text(text), g["kind"], g["coords"], family)


def is_polygonal(geom) -> Column:
    return _text(geom)["kind"].isin(*POLYGON_KINDS)


_WS = r"[ \t\n\r]"
_NUM_SQL = r"[-+]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][-+]?[0-9]+)?"


def _decode_sql(text_col: str, srid: int, family: str, out: str) -> tuple[list[dict], str]:
    """The decoding stages and the final (geometry, fault) generator as Spark SQL text.

    Stages: strip an EWKT ``SRID=n;`` prefix, take the type word and the parenthesized body,
    turn ``x y`` pairs into ``[x,y]`` and parentheses into brackets, parse with ``from_json``
    at the nesting depth of the type, and keep only positions that are exactly (x, y) pairs.
    ``coords`` is null for null, EMPTY or malformed text. The fault follows the rules of
    :func:`geometry_fault`. Written as SQL so a plan is built with one call per stage rather
    than one per expression node."""
    t = f"trim(`{text_col}`)"
    kinds = POLYGON_KINDS if family == "polygon" else LINE_KINDS
    other = LINE_KINDS if family == "polygon" else POLYGON_KINDS

    def q(names):
        return ", ".join(f"'{k}'" for k in names)

    steps = [
        {"_w_srid": f"regexp_extract({t}, '^SRID=([0-9]+);', 1)",
         "_w_text": f"regexp_replace({t}, '^SRID=[0-9]+;{_WS}*', '')"},
        {"_w_kind": "upper(regexp_extract(_w_text, '^([A-Za-z]+)', 1))",
         "_w_body": f"regexp_extract(_w_text, '^[A-Za-z]+{_WS}*([(].*[)])$', 1)"},
        {"_w_json": f"translate(regexp_replace(_w_body, '({_NUM_SQL}){_WS}+({_NUM_SQL})', '[$1,$2]'), '()', '[]')"},
        {"_w_parsed": f"""CASE WHEN _w_body = '' THEN CAST(NULL AS {COORDS_TYPE})
            WHEN _w_kind = 'POLYGON' THEN from_json(concat('[', _w_json, ']'), '{COORDS_TYPE}')
            WHEN _w_kind = 'MULTIPOLYGON' THEN from_json(_w_json, '{COORDS_TYPE}')
            WHEN _w_kind = 'LINESTRING' THEN from_json(concat('[[', _w_json, ']]'), '{COORDS_TYPE}')
            WHEN _w_kind = 'MULTILINESTRING' THEN transform(from_json(_w_json, '{LINE_PARTS_TYPE}'), p -> array(p))
            END"""},
        {"_w_coords": "CASE WHEN forall(flatten(flatten(_w_parsed)), v -> size(v) = 2) THEN _w_parsed END"},
        {"_w_verts": "flatten(flatten(_w_coords))"},
        {"_w_xs": "transform(_w_verts, v -> v[0])", "_w_ys": "transform(_w_verts, v -> v[1])"},
    ]
    if family == "polygon":
        open_ring = "exists(flatten(_w_coords), r -> coalesce(try_element_at(r, 1) <> try_element_at(r, -1), false))"
        too_few = "exists(flatten(_w_coords), r -> size(r) < 4)"
    else:
        open_ring = "false"
        too_few = "exists(flatten(_w_coords), r -> size(r) < 2)"
    fault = f"""CASE WHEN `{text_col}` IS NULL THEN 'null'
        WHEN upper(trim(`{text_col}`)) LIKE '%EMPTY' THEN 'empty'
        WHEN _w_coords IS NULL OR NOT _w_kind IN ({q(POLYGON_KINDS + LINE_KINDS)}) THEN 'unparseable'
        WHEN _w_kind IN ({q(other)}) THEN 'wrong_type'
        WHEN NOT _w_kind IN ({q(kinds)}) THEN 'unparseable'
        WHEN {open_ring} THEN 'open_ring'
        WHEN {too_few} THEN 'too_few_points' END"""
    geom = f"""named_struct('kind', CASE WHEN _w_kind <> '' THEN _w_kind END,
        'srid', CASE WHEN _w_srid <> '' THEN CAST(_w_srid AS INT) ELSE {int(srid)} END,
        'coords', _w_coords, 'xmin', array_min(_w_xs), 'ymin', array_min(_w_ys),
        'xmax', array_max(_w_xs), 'ymax', array_max(_w_ys))"""
    gen = f"inline(array(named_struct('{out}', {geom}, '{out}_fault', {fault})))"
    return steps, gen


def with_geometry(df, text_col: str, family: str, out: str = "geom", srid: int = 3005):
    """Decode ``text_col`` into ``out`` and add ``<out>_fault``; the text column is kept.

    Both come out of a one-row ``inline`` generator. Filters on them (such as keeping usable
    rows) therefore stay above the decoding: Catalyst cannot push a predicate through a
    generator, so it cannot copy the decoding expression into the filter and evaluate it
    twice."""
    steps, gen = _decode_sql(text_col, srid, family, out)
    cols = list(df.columns)
    for st in steps:
        df = df.withColumns({k: F.expr(v) for k, v in st.items()})
    return df.select(*cols, F.expr(gen))


def _ring_twice_area(r: Column) -> Column:
    """Twice the signed shoelace area of one closed ring, about its first vertex."""
    o = r[0]
    n = F.size(r)
    heads = F.slice(r, 1, n - 1)
    tails = F.slice(r, 2, n - 1)
    terms = F.zip_with(heads, tails, lambda p, q: (p[0] - o[0]) * (q[1] - o[1]) - (q[0] - o[0]) * (p[1] - o[1]))
    return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def area_m2(geom) -> Column:
    """Planar area in m2: each part's shell minus its holes, ring direction ignored (shoelace
    about each ring's first vertex). Null unless the geometry is polygonal."""
    g = f"`{geom}`" if isinstance(geom, str) else None
    if g is None:
        return _area_from_column(geom)
    ring2 = ("abs(aggregate(zip_with(slice(r, 1, size(r) - 1), slice(r, 2, size(r) - 1), "
             "(a, b) -> (a[0] - r[0][0]) * (b[1] - r[0][1]) - (b[0] - r[0][0]) * (a[1] - r[0][1])), "
             "0D, (x, y) -> x + y))")
    part = f"aggregate(transform(p, (r, i) -> (CASE WHEN i = 0 THEN 1D ELSE -1D END) * {ring2}), 0D, (x, y) -> x + y)"
    total = f"aggregate(transform({g}.coords, p -> {part}), 0D, (x, y) -> x + y) / 2"
    return F.expr(f"CASE WHEN {g}.kind IN ('POLYGON', 'MULTIPOLYGON') "
                  f"AND forall(flatten({g}.coords), r -> size(r) >= 2) THEN {total} END")


def _area_from_column(geom) -> Column:
    g = _text(geom)

    def part_area(part):
        signed = F.transform(part, lambda r, i: F.when(i == 0, 1.0).otherwise(-1.0) * F.abs(_ring_twice_area(r)))
        return F.aggregate(signed, F.lit(0.0), lambda a, b: a + b)

    total = F.aggregate(F.transform(g["coords"], part_area), F.lit(0.0), lambda a, b: a + b) / 2.0
    return F.when(is_polygonal(g) & F.forall(F.flatten(g["coords"]), lambda r: F.size(r) >= 2), total)


def length_m(geom) -> Column:
    """Sum of Euclidean segment lengths over all parts (rings for polygons), in metres."""
    g = _text(geom)

    def ring_len(r):
        n = F.size(r)
        segs = F.zip_with(F.slice(r, 1, n - 1), F.slice(r, 2, n - 1),
                          lambda p, q: F.sqrt((q[0] - p[0]) * (q[0] - p[0]) + (q[1] - p[1]) * (q[1] - p[1])))
        return F.aggregate(segs, F.lit(0.0), lambda a, b: a + b)

    rings = F.filter(F.flatten(g["coords"]), lambda r: F.size(r) >= 2)
    return F.aggregate(F.transform(rings, ring_len), F.lit(0.0), lambda a, b: a + b)


def n_vertices(geom) -> Column:
    return F.size(F.flatten(F.flatten(_text(geom)["coords"])))


def n_parts(geom) -> Column:
    return F.size(_text(geom)["coords"])


def n_rings(geom) -> Column:
    return F.size(F.flatten(_text(geom)["coords"]))


def encode_wkt(geom, digits: int | None = None) -> Column:
    """Canonical WKT text: upper-case type, one space after it, positions as ``x y``, ``, `` between
    positions. Numbers keep their full precision, or get a fixed number of decimals. Null for
    unusable geometry."""
    g = _text(geom)

    def position(v):
        if digits is None:
            return F.concat_ws(" ", v[0].cast("string"), v[1].cast("string"))
        return F.format_string(f"%.{digits}f %.{digits}f", v[0], v[1])

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, position), ", "), F.lit(")"))

    def polygon(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring), ", "), F.lit(")"))

    parts_poly = F.transform(g["coords"], polygon)
    parts_line = F.transform(g["coords"], lambda p: ring(p[0]))
    return (
        F.when(g["coords"].isNull(), F.lit(None).cast("string"))
        .when(g["kind"] == "POLYGON", F.concat(F.lit("POLYGON "), parts_poly[0]))
        .when(g["kind"] == "MULTIPOLYGON", F.concat(F.lit("MULTIPOLYGON ("), F.array_join(parts_poly, ", "), F.lit(")")))
        .when(g["kind"] == "LINESTRING", F.concat(F.lit("LINESTRING "), parts_line[0]))
        .when(g["kind"] == "MULTILINESTRING", F.concat(F.lit("MULTILINESTRING ("), F.array_join(parts_line, ", "), F.lit(")")))
    )


# ---------------------------------------------------------------------------------------
# Projections. EPSG:3005 is Albers equal-area conic on GRS80 with standard parallels 50 and
# 58.5 degrees, origin 45N 126W and false easting 1,000,000 m (Snyder, Map Projections: A
# Working Manual, 1987, eqs. 14-1 to 14-21 and 3-18). NAD83 is treated as WGS84. EPSG:3857 is
# spherical Mercator on radius 6,378,137 m.
# ---------------------------------------------------------------------------------------

GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
ALBERS_PARALLELS = (50.0, 58.5)
ALBERS_ORIGIN = (45.0, -126.0)  # latitude, longitude
ALBERS_FALSE_EASTING = 1_000_000.0
ALBERS_FALSE_NORTHING = 0.0
MERCATOR_RADIUS = 6378137.0


def _albers_constants():
    e2 = 2 * GRS80_F - GRS80_F ** 2
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def m(phi):
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    p1, p2 = (math.radians(v) for v in ALBERS_PARALLELS)
    p0 = math.radians(ALBERS_ORIGIN[0])
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = GRS80_A * math.sqrt(c - n * q(p0)) / n
    qp = 1 - ((1 - e2) / (2 * e)) * math.log((1 - e) / (1 + e))
    return dict(e2=e2, n=n, c=c, rho0=rho0, qp=qp)


_AL = _albers_constants()


def albers_to_lonlat(x: Column, y: Column):
    """Inverse Albers (EPSG:3005) to longitude and latitude in degrees."""
    n, c, rho0, qp, e2 = _AL["n"], _AL["c"], _AL["rho0"], _AL["qp"], _AL["e2"]
    xs = x - F.lit(ALBERS_FALSE_EASTING)
    ys = F.lit(rho0) - (y - F.lit(ALBERS_FALSE_NORTHING))
    rho = F.sqrt(xs * xs + ys * ys)
    theta = F.atan2(xs, ys)
    qq = (F.lit(c) - (rho * F.lit(n / GRS80_A)) * (rho * F.lit(n / GRS80_A))) / F.lit(n)
    ratio = qq / F.lit(qp)
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = (beta
           + F.lit(e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * beta)
           + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * beta)
           + F.lit(761 * e6 / 45360) * F.sin(6 * beta))
    lon = F.lit(ALBERS_ORIGIN[1]) + F.degrees(theta / F.lit(n))
    return lon, F.degrees(phi)


def lonlat_to_mercator(lon: Column, lat: Column):
    x = F.lit(MERCATOR_RADIUS) * F.radians(lon)
    y = F.lit(MERCATOR_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def mercator_to_lonlat(x: Column, y: Column):
    lon = F.degrees(x / F.lit(MERCATOR_RADIUS))
    lat = F.degrees(2 * F.atan(F.exp(y / F.lit(MERCATOR_RADIUS))) - F.lit(math.pi / 2))
    return lon, lat


def _map_vertices(coords: Column, f) -> Column:
    return F.transform(coords, lambda p: F.transform(p, lambda r: F.transform(r, f)))


def project_coords(coords: Column, target: int) -> Column:
    """Reproject EPSG:3005 coordinates (part, ring, vertex) to EPSG:4326 (longitude first) or
    EPSG:3857. Each stage maps every vertex once and hands its results to the next, so no
    term of the inverse series is evaluated twice."""
    if target not in (4326, 3857):
        raise ValueError(f"unsupported target SRID {target}")
    n, c, rho0, qp, e2 = _AL["n"], _AL["c"], _AL["rho0"], _AL["qp"], _AL["e2"]
    e4, e6 = e2 * e2, e2 * e2 * e2
    k2 = e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040
    k4 = 23 * e4 / 360 + 251 * e6 / 3780
    k6 = 761 * e6 / 45360
    # easting and northing from the projection's apex
    out = _map_vertices(coords, lambda v: F.array(v[0] - F.lit(ALBERS_FALSE_EASTING),
                                                  F.lit(rho0) - (v[1] - F.lit(ALBERS_FALSE_NORTHING))))
    # polar radius and angle
    out = _map_vertices(out, lambda v: F.array(F.sqrt(v[0] * v[0] + v[1] * v[1]), F.atan2(v[0], v[1])))
    # authalic latitude and angle
    out = _map_vertices(out, lambda v: F.array(
        F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.lit(c) - F.pow(v[0] * F.lit(n / GRS80_A), 2)) / F.lit(n * qp)))),
        v[1]))
    # longitude and geodetic latitude in degrees
    out = _map_vertices(out, lambda v: F.array(
        F.lit(ALBERS_ORIGIN[1]) + F.degrees(v[1] / F.lit(n)),
        F.degrees(v[0] + F.lit(k2) * F.sin(2 * v[0]) + F.lit(k4) * F.sin(4 * v[0]) + F.lit(k6) * F.sin(6 * v[0]))))
    if target == 3857:
        out = _map_vertices(out, lambda v: F.array(
            F.lit(MERCATOR_RADIUS) * F.radians(v[0]),
            F.lit(MERCATOR_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(v[1]) / 2))))
    return out


def reproject_frame(df, geom: str, target: int, out: str):
    """Add ``out``: the geometry struct of ``geom`` reprojected to ``target`` with its bounds.
    The projected coordinates are computed once as a column and then measured."""
    df = df.withColumn("_proj", project_coords(F.col(geom)["coords"], target))
    df = df.withColumn("_proj_v", F.flatten(F.flatten(F.col("_proj"))))
    xs = F.transform("_proj_v", lambda v: v[0])
    ys = F.transform("_proj_v", lambda v: v[1])
    st = F.struct(F.col(geom)["kind"].alias("kind"), F.lit(target).alias("srid"), F.col("_proj").alias("coords"),
                  F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                  F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    return df.withColumn(out, st).drop("_proj", "_proj_v")


def reproject(geom, target: int) -> Column:
    """Reproject an EPSG:3005 geometry struct to EPSG:3857 or EPSG:4326 (x = longitude).
    For whole frames prefer :func:`reproject_frame`, which computes the coordinates once."""
    g = _text(geom)
    coords = project_coords(g["coords"], target)
    verts = F.flatten(F.flatten(coords))
    return F.struct(
        g["kind"].alias("kind"), F.lit(target).alias("srid"), coords.alias("coords"),
        F.array_min(F.transform(verts, lambda v: v[0])).alias("xmin"),
        F.array_min(F.transform(verts, lambda v: v[1])).alias("ymin"),
        F.array_max(F.transform(verts, lambda v: v[0])).alias("xmax"),
        F.array_max(F.transform(verts, lambda v: v[1])).alias("ymax"),
    )


def assign_srid(geom, srid: int) -> Column:
    """Declare a coordinate system without moving coordinates."""
    return _text(geom).withField("srid", F.lit(srid))
