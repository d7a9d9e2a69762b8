"""Clipping, conflicts, covered land and exclusion reasons on hand-made tables (names and ids are made
up), and the joins of growing layers on a dense cell."""

import datetime as dt

import numpy as np
import pytest

from boreal.functions import geometry as G
from boreal.operators import nearest
from boreal.plans import exclusions, history, reports, spatial_jobs
from boreal.plans.context import ReportInputs
from boreal.sources.tables import SCHEMAS

X, Y = 1_000_000, 400_000
ORG = "ORG_A"
DAY = dt.datetime(2025, 2, 1)


def ring(*pts):
    return "(" + ", ".join(f"{x + X} {y + Y}" for x, y in (*pts, pts[0])) + ")"


def box(x0, y0, x1, y1, *holes):
    return "POLYGON (" + ", ".join([ring((x0, y0), (x1, y0), (x1, y1), (x0, y1)), *holes]) + ")"


def line(*pts):
    return "LINESTRING (" + ", ".join(f"{x + X} {y + Y}" for x, y in pts) + ")"


def harvest(fid, label, shape, status="ACTIVE", issued=DAY):
    return (fid, label, "Timber Sale", "T01", "HI", status, issued, None, "DSI", shape)


def road(fid, file, shape, retired=None, editor="USER", changed=DAY):
    return (fid, file, "1", DAY, DAY, changed, retired, 1, editor, shape)


def section(fid, label, shape, status="ACTIVE", awarded=None):
    return (fid, label, "1", 0.3, 0, "B13", "Road Permit", "HI", status, awarded, None, "DSI", shape)


TABLES = {
    "consultation_areas": [(1, ORG, box(0, 0, 20_000, 10_000))],
    "landscape_units": [(11, "Alpha", box(0, 0, 10_000, 10_000)), (12, "Beta", box(10_000, 0, 20_000, 8000)), (13, "Far", box(50_000, 0, 60_000, 10_000))],
    "harvest_areas": [(9, "Important Harvest Area", "ACTIVE", box(0, 0, 300, 300))],
    "nation_areas": [(21, "West", box(0, 0, 1000, 1000)), (22, "East", box(1000, 0, 2000, 1000))],
    "harvest_auth": [
        harvest(101, "H1 1", box(900, 100, 1200, 200)), harvest(101, "H1 1", box(900, 100, 1200, 200)),
        harvest(102, "H2 1", box(800, 300, 1100, 600, ring((850, 350), (950, 350), (950, 450), (850, 450)))),
        harvest(103, "H3 1", box(950, 120, 1000, 180)),                       # inside the first
        harvest(104, None, box(2000, 0, 2100, 1000)),                         # touches a nation, as no label does
        harvest(105, "H5 1", box(400, 400, 500, 500), status="RETIRED"),
        harvest(106, "H6 1", "POLYGON ((1 2, 3 4"), harvest(107, "H7 1", None), harvest(108, "H8 1", box(9000, 7000, 11_000, 8000)),
        harvest(109, "H9 1", box(30_000, 0, 30_100, 100)), harvest(110, "HA 1", box(100, 700, 200, 800), issued=None),
        harvest(111, "HB 1", box(15_000, 9000, 15_100, 9100))],
    "harvest_amend": [("HA", "1", dt.datetime(2025, 3, 1)), ("H5", "1", DAY)],
    "road_lines": [road(201, "R1", line((500, 0), (1500, 0))), road(202, "R2", line((9500, 5000), (10_500, 5000)), retired=DAY),
                   road(203, "R3", line((10_000, 1000), (10_000, 3000))), road(204, "R4", line((100, 100), (200, 100))),
                   road(205, "R5", line((100, 100), (200, 100)), editor="a DATAFIX"), road(206, "R6", line((1, 1), (2, 2)), changed=None)],
    "road_sections": [section(301, "R1 1", None), section(302, "R2 1", None), section(303, "R3 1", line((0, 0), (1, 1))), section(304, "R4 1", None, "RETIRED"),
                      section(305, "R5 1", None), section(306, "R6 1", None, awarded=dt.datetime(2001, 1, 1)),
                      section(307, "R6 1", line((5, 5), (6, 6)), status="PENDING", awarded=DAY)],
    "special_use_polys": [(401, "S1", "Pit", "HI", 0, "ACTIVE", "DSI", None, box(1100, 0, 1300, 400)),
                          (402, "S2", "Pit", "HI", 0, "ACTIVE", "DSI", DAY, box(1100, 0, 1300, 400)),
                          (403, "S3", "Pit", "HI", 0, "ACTIVE", "DSI", None, box(1200, 100, 1300, 200)),
                          (404, "S4", "Pit", "HI", 0, "ACTIVE", "DSI", None, box(5, 5, 9, 9))],
    "special_use_permits": [("S1", DAY, DAY, "USER"), ("S3", DAY, DAY, "datafix")],
    "recreation_polys": [(501, "P1", "HI", "Site", "ACTIVE", DAY, 2, "DCR", box(800, 300, 1100, 600)),
                         (502, "P2", "HI", "Site", "ACTIVE", dt.datetime(2025, 8, 31, 1), 2, "DCR", box(0, 0, 10, 10))],
    "recreation_lines": [(601, "L1", 0.3, "HI", "Trail", "ACTIVE", DAY, None, "DSI", line((700, 200), (1000, 200), (1000, 900)))],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("overlay_tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_reasons(spark, base):
    rows = exclusions.report_exclusion_reasons(spark, base, 2025, ORG).collect()
    reason = {r["FEATURE_ID"]: r["REASON"] for r in rows}
    assert len(rows) == len(reason)
    assert reason == {101: "reported", 102: "reported", 103: "reported", 104: "reported", 105: "status", 106: "area", 107: "area", 108: "reported",
                      109: "area", 110: "reported", 111: "unit", 201: "reported", 202: "retired", 203: "reported", 204: "status", 205: "editor", 206: "date",
                      401: "reported", 402: "retired", 403: "editor", 404: "permit", 501: "reported", 502: "date", 601: "reported"}
    inputs = ReportInputs(spark, base)
    for dataset, report in reports.REPORTS.items():
        told = {r["MAP_LABEL"] for r in report(inputs, 2025, ORG).select("MAP_LABEL").collect()}
        assert told == {r["MAP_LABEL"] for r in rows if r["DATASET"] == dataset and r["REASON"] == "reported"}


def test_history_names_the_years_of_each_label(spark, base):
    rows = {(r["DATASET"], r["MAP_LABEL"]): tuple(r)[2:] for r in history.reporting_history(spark, base, ORG).collect()}
    told, never = ("2025", 1, 2025, 2025), (None, 0, None, None)
    assert rows == {
        ("forest_auth", "H1 1"): told, ("forest_auth", "H2 1"): told, ("forest_auth", "H3 1"): told, ("forest_auth", "H8 1"): told,
        ("forest_auth", "HA 1"): told, ("forest_auth", "HB 1"): never,  # amended only; in no landscape unit
        ("forest_road", "R1 1"): told, ("forest_road", "R2 1"): never, ("forest_road", "R3 1"): told, ("forest_road", "R5 1"): never,
        ("forest_road", "R6 1"): ("2001", 1, 2001, 2001), ("spec_use", "S1"): told, ("spec_use", "S2"): never, ("spec_use", "S3"): never,
        ("spec_use", "S4"): never, ("recr_poly", "P1"): told, ("recr_poly", "P2"): never, ("recr_line", "L1"): told}
    inputs = ReportInputs(spark, base)
    for dataset, year in [*((d, 2025) for d in reports.REPORTS), ("forest_road", 2001)]:
        labels = {r["MAP_LABEL"] for r in reports.REPORTS[dataset](inputs, year, ORG).select("MAP_LABEL").collect()} - {None}
        assert labels == {label for (d, label), r in rows.items() if d == dataset and str(year) in (r[0] or "")}


def test_active_lines_follow_their_sections(spark, base):
    rows = {r["TABLE_NAME"]: r for r in spatial_jobs.aoi_feature_counts_by_org(spark, base).collect()}
    assert (rows["road_lines"]["FEATURES"], rows["road_lines"]["ACTIVE_FEATURES"]) == (6, 5)
    assert (rows["harvest_auth"]["FEATURES"], rows["harvest_auth"]["ACTIVE_FEATURES"], rows["harvest_auth"]["LABELS"]) == (8, 7, 7)


@pytest.fixture(scope="module")
def crowd(spark):
    """2,000 small squares in one corner of a cell, and some large ones."""
    rng = np.random.default_rng(5)
    rows = [(i, *rng.uniform(100, 400, 2), float(rng.uniform(1, 8))) for i in range(2000)]
    rows += [(5000 + i, *rng.uniform(-3000, 9000, 2), 4000.0) for i in range(12)]
    shapes = spark.createDataFrame([(i, box(x, y, x + s, y + s)) for i, x, y, s in rows], "key long, wkt string")
    return rows, G.with_geometry(shapes, "wkt", "polygon").select("key", "geom").cache()


def test_nearest_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    feats = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 300_000, (150, 2)))] + [(900, 900_000.0, -500_000.0)]
    zones = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(100_000, 140_000, (25, 2)))] + [(98, 250_000.0, 0.0), (99, 250_000.0, 0.0)]

    def layer(rows, size, key, geom):
        df = spark.createDataFrame([(i, box(x, y, x + size, y + size)) for i, x, y in rows], f"{key} long, wkt string")
        return G.with_geometry(df, "wkt", "polygon", geom).select(key, geom)
    found = {r[0]: (r[1], r[2]) for r in nearest.nearest_shapes(
        layer(feats, 50, "f", "fg"), layer(zones, 3000, "z", "zg"), "f", "z", "fg", "zg").collect()}

    def gap(a, b, s, t):
        return max(0.0, b - (a + s), a - (b + t))
    for f, x, y in feats:
        want = min((float(np.hypot(gap(x, zx, 50, 3000), gap(y, zy, 50, 3000))), z) for z, zx, zy in zones)
        assert found[f] == (want[1], pytest.approx(want[0], abs=1e-6))
    none = layer(zones, 1, "z", "zg").where("z < 0")
    assert nearest.nearest_shapes(layer(feats, 50, "f", "fg"), none, "f", "z", "fg", "zg").count() == 0
