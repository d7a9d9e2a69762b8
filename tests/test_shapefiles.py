"""Folders of shapefiles, written byte by byte by the test."""

import struct

import pytest
from pyspark.sql import functions as F

from boreal.functions import geometry as G
from boreal.sources.shapefiles import read_shapefiles

ALBERS = ('PROJCS["BC_Albers",PROJECTION["Albers_Conic_Equal_Area"],PARAMETER["standard_parallel_1",50],PARAMETER["standard_parallel_2",58.5],'
          'PARAMETER["longitude_of_center",-126],PARAMETER["false_easting",1000000]]')


def ring(x0, y0, x1, y1):
    """Clockwise, as shells are."""
    return [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]


def write(folder, name, kind, rows):
    """Rows are (id, label, rings or None)."""
    shapes, index, at = b"", b"", 50
    for n, (_, _, rings) in enumerate(rows, 1):
        body = struct.pack("<i", 0)
        if rings:
            points = [p for r in rings for p in r]
            box = [f(p[i] for p in points) for f in (min, max) for i in (0, 1)]
            body = struct.pack("<i4d2i", kind, *box, len(rings), len(points)) + b"".join(
                struct.pack("<i", sum(map(len, rings[:k]))) for k in range(len(rings))) + b"".join(struct.pack("<2d", *p) for p in points)
        shapes += struct.pack(">2i", n, len(body) // 2) + body
        index += struct.pack(">2i", at, len(body) // 2)
        at += 4 + len(body) // 2
    fields = struct.pack("<11sc4xBB14x", b"ident", b"N", 18, 0) + struct.pack("<11sc4xBB14x", b"label", b"C", 20, 0) + \
        struct.pack("<11sc4xBB14x", b"size", b"N", 8, 2)
    table = b"".join(b" " + str(i).rjust(18).encode() + label.encode().ljust(20) + (b"%8.2f" % i if i % 2 else b" " * 8) for i, label, _ in rows)
    for ending, data in {"shp": struct.pack(">i20xi72x", 9994, at) + shapes, "shx": struct.pack(">i20xi72x", 9994, 50 + 4 * len(rows)) + index,
                         "dbf": struct.pack("<4xIHH20x", len(rows), 129, 47) + fields + b"\r" + table, "prj": ALBERS.encode()}.items():
        (folder / f"{name}.{ending}").write_bytes(data)


@pytest.fixture
def layer(tmp_path):
    hole = ring(2, 2, 4, 4)[::-1]
    write(tmp_path, "first", 5, [(1, "a", [ring(0, 0, 10, 10), hole]), (2, "", None),
                                 (3, "é  ", [ring(0, 0, 10, 10), ring(20, 0, 30, 10), ring(22, 2, 23, 3)[::-1]])])
    write(tmp_path, "second", 5, [(4, "b", [ring(5, 5, 6, 7)])])
    return tmp_path


def test_shapes_and_attributes(spark, layer):
    df = read_shapefiles(spark, str(layer))
    assert dict(df.dtypes[:3]) == {"ident": "bigint", "label": "string", "size": "double"}
    rows = {r[0]: tuple(r[1:]) for r in df.select("ident", "label", "size", "geom.kind", G.area_m2("geom"), G.n_rings("geom"), "geom.xmax").collect()}
    assert rows == {1: ("a", 1.0, "POLYGON", 96.0, 2, 10.0), 2: (None, None, None, None, rows[2][4], None),
                    3: ("é", 3.0, "MULTIPOLYGON", 199.0, 3, 30.0), 4: ("b", None, "POLYGON", 2.0, 1, 6.0)}
    parts = df.where("ident = 3").select(F.transform("geom.coords", lambda p: F.size(p))).first()[0]
    assert sorted(parts) == [1, 2]


def test_lines(spark, tmp_path):
    write(tmp_path, "roads", 3, [(1, "r", [[(0, 0), (3, 4)], [(5, 5), (5, 6)]])])
    r = read_shapefiles(spark, str(tmp_path)).select("geom.kind", G.length_m("geom")).first()
    assert tuple(r) == ("MULTILINESTRING", 6.0)


def damaged(layer, name, change):
    (layer / name).write_bytes(change((layer / name).read_bytes()))


@pytest.mark.parametrize("name, change, says", [
    ("first.shp", lambda b: b[:-9], "first.shp: cut off"),
    ("second.dbf", lambda b: b[:-40], "second.dbf: cut off"),
    ("first.shp", lambda b: b[:100] + b"\xff" * 8 + b[108:], "first.shp: record 1 is damaged"),
    ("second.shp", lambda b: b"PK" + b[2:], "second.shp: not a shapefile"),
    ("second.prj", lambda b: b.replace(b"-126", b"-123"), "second.prj: reports need EPSG:3005"),
])
def test_damaged_files_are_named(spark, layer, name, change, says):
    damaged(layer, name, change)
    with pytest.raises(Exception, match=says):
        read_shapefiles(spark, str(layer)).collect()


def test_other_formats_are_rejected(spark, layer):
    (layer / "notes.gdb").write_bytes(b"x")
    with pytest.raises(Exception, match="notes.gdb: not a file of a shapefile"):
        read_shapefiles(spark, str(layer)).collect()
