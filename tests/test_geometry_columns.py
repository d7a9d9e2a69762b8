"""WKT decoding, validity reasons, measures, WKT output and reprojection as Spark columns."""

import pytest
from pyspark.sql import functions as F

from boreal.functions import geometry as G

ROWS = [
    (1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 2 4, 4 4, 4 2, 2 2))", "polygon"),
    (2, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5)))", "polygon"),
    (3, "LINESTRING (0 0, 3 4)", "line"),
    (4, "MULTILINESTRING ((0 0, 3 4), (10 10, 10 12))", "line"),
    (5, None, "polygon"),
    (6, "POLYGON EMPTY", "polygon"),
    (7, "POLYGON ((0 0, 10 0, 10 1", "polygon"),           # made-up truncated text
    (8, "LINESTRING (0 0, 1 1)", "polygon"),
    (9, "POLYGON ((0 0, 10 0, 10 10, 0 10))", "polygon"),
    (10, "POLYGON ((0 0, 1 0, 0 0))", "polygon"),
    (11, "SRID=3005;POLYGON ((1.5e6 4e5, 1500010 400000, 1500010 400010, 1.5e6 4e5))", "polygon"),
    (12, "LINESTRING (5 5)", "line"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame(ROWS, "id int, wkt string, family string")
    out = []
    for fam in ("polygon", "line"):
        part = G.with_geometry(df.where(F.col("family") == fam), "wkt", fam)
        out.append(part.select("id", "geom", "geom_fault", G.area_m2("geom").alias("area"),
                               G.length_m("geom").alias("length"), G.encode_wkt("geom", 2).alias("text"),
                               G.n_vertices("geom").alias("nv")))
    return {r["id"]: r for r in out[0].unionByName(out[1]).collect()}


def test_faults(decoded):
    want = {1: None, 2: None, 3: None, 4: None, 5: "null", 6: "empty", 7: "unparseable", 8: "wrong_type",
            9: "open_ring", 10: "too_few_points", 11: None, 12: "too_few_points"}
    assert {k: r["geom_fault"] for k, r in decoded.items()} == want


def test_structure_and_bounds(decoded):
    g = decoded[4]["geom"]
    assert g["kind"] == "MULTILINESTRING" and len(g["coords"]) == 2
    assert (g["xmin"], g["ymin"], g["xmax"], g["ymax"]) == (0, 0, 10, 12)
    assert decoded[11]["geom"]["srid"] == 3005 and decoded[11]["geom"]["xmin"] == 1.5e6
    assert decoded[1]["nv"] == 10


def test_measures(decoded):
    assert decoded[1]["area"] == pytest.approx(96.0)
    assert decoded[2]["area"] == pytest.approx(4.5)
    assert decoded[3]["length"] == pytest.approx(5.0)
    assert decoded[4]["length"] == pytest.approx(7.0)


def test_wkt_round_trip(spark, decoded):
    text = decoded[2]["text"]
    assert text == "MULTIPOLYGON (((0.00 0.00, 1.00 0.00, 1.00 1.00, 0.00 0.00)), ((5.00 5.00, 7.00 5.00, 7.00 7.00, 5.00 7.00, 5.00 5.00)))"
    again = G.with_geometry(spark.createDataFrame([(text,)], "wkt string"), "wkt", "polygon").first()
    assert again["geom"]["coords"] == decoded[2]["geom"]["coords"]


def test_projection_control_points(spark):
    df = spark.createDataFrame([(1_000_000.0, 0.0), (1_000_000.0, 400_000.0), (1_100_000.0, 500_000.0)], "x double, y double")
    lon, lat = G.albers_to_lonlat(F.col("x"), F.col("y"))
    mx, my = G.lonlat_to_mercator(lon, lat)
    blon, blat = G.mercator_to_lonlat(mx, my)
    rows = df.select(lon.alias("lon"), lat.alias("lat"), mx.alias("mx"), my.alias("my"),
                     blon.alias("blon"), blat.alias("blat")).collect()
    want = [(-126.0, 45.0, -14026255.8, 5621521.5), (-126.0, 48.616024, -14026255.8, 6209958.2),
            (-124.620017, 49.507527, -13872636.9, 6361421.0)]
    for r, (lo, la, x, y) in zip(rows, want):
        assert r["lon"] == pytest.approx(lo, abs=1e-6) and r["lat"] == pytest.approx(la, abs=1e-6)
        assert r["mx"] == pytest.approx(x, abs=0.1) and r["my"] == pytest.approx(y, abs=0.1)
        assert r["blon"] == pytest.approx(r["lon"], abs=1e-9) and r["blat"] == pytest.approx(r["lat"], abs=1e-9)


def test_staged_projection_matches_control_points(spark):
    wkt = "LINESTRING (1000000 0, 1000000 400000, 1100000 500000)"
    df = G.with_geometry(spark.createDataFrame([(wkt,)], "wkt string"), "wkt", "line")
    merc = G.reproject_frame(df, "geom", 3857, "m").first()["m"]
    geo = G.reproject_frame(df, "geom", 4326, "g").first()["g"]
    want_m = [(-14026255.8, 5621521.5), (-14026255.8, 6209958.2), (-13872636.9, 6361421.0)]
    want_g = [(-126.0, 45.0), (-126.0, 48.616024), (-124.620017, 49.507527)]
    for (x, y), v in zip(want_m, merc["coords"][0][0]):
        assert v[0] == pytest.approx(x, abs=0.1) and v[1] == pytest.approx(y, abs=0.1)
    for (x, y), v in zip(want_g, geo["coords"][0][0]):
        assert v[0] == pytest.approx(x, abs=1e-6) and v[1] == pytest.approx(y, abs=1e-6)
    assert merc["xmin"] == pytest.approx(-14026255.8, abs=0.1) and merc["ymax"] == pytest.approx(6361421.0, abs=0.1)
    assert G.reproject("geom", 3857) is not None
