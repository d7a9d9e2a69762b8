"""Rules that must not depend on the session's time zone, zone ids that repeat across layers,
and storage that cannot be read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boreal.functions import geometry as G
from boreal.functions import rules as R
from boreal.operators import spatial as SP


@pytest.fixture(params=["UTC", "America/Vancouver"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_year_bounds_and_date_text(spark, zone):
    rows = spark.sql("""SELECT timestamp_ntz'2024-08-31 00:00:00' AS A_DATE UNION ALL
        SELECT timestamp_ntz'2023-08-31 20:00:00' UNION ALL SELECT timestamp_ntz'2024-03-10 02:30:00'""")
    got = R.stringify_dates(rows.withColumn("ok", R.in_reporting_year("A_DATE", 2024))).collect()
    assert {(r["A_DATE"], r["ok"]) for r in got} == {
        ("2024-08-31 00:00:00", True), ("2023-08-31 20:00:00", False), ("2024-03-10 02:30:00", True)}


def test_polygon_with_an_empty_ring_has_a_fault(spark):
    df = spark.createDataFrame([("POLYGON (())",)], "shape string")
    assert G.with_geometry(df, "shape", "polygon").first()["geom_fault"] is not None


def test_zones_of_two_layers_may_share_an_id(spark):
    far, near = "POLYGON ((90 90, 99 90, 99 99, 90 99, 90 90))", "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0))"
    zones = G.with_geometry(spark.createDataFrame(
        [("a", 1, near), ("b", 1, far)], "z_layer string, z_id long, w string"), "w", "polygon", "zgeom")
    zones = zones.select("z_layer", "z_id", F.concat_ws(":", "z_layer", "z_id").alias("z_key"), "zgeom")
    feats = G.with_geometry(spark.createDataFrame([(7, near)], "feature_id long, w string"), "w", "polygon")
    for small in (True, False):
        got = SP.spatial_pairs(feats.select("feature_id", "geom"), zones, right_key="z_key", right_small=small)
        assert [r["z_layer"] for r in got.collect()] == ["a"]
