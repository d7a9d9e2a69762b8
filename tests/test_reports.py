"""The five yearly reports on a small hand-made table set whose expected rows were worked
out by hand from the report rules (all names, ids and shapes are made up for the test)."""

import datetime as dt

import pytest

from boreal.plans import publish, reports as RP
from boreal.plans.context import ReportInputs, ZoneContext
from boreal.sources import sinks
from boreal.sources.tables import SCHEMAS

OX, OY = 1_000_000, 400_000
YEAR, ORG = 2025, "ORG_A"


def box(x0, y0, x1, y1):
    p = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return "POLYGON ((" + ", ".join(f"{x + OX} {y + OY}" for x, y in p) + "))"


def line(*pts):
    return "LINESTRING (" + ", ".join(f"{x + OX} {y + OY}" for x, y in pts) + ")"


def t(*a):
    return dt.datetime(*a)


def tables():
    h = {"consultation_areas": [(1, ORG, box(0, 0, 1000, 1000)), (2, ORG, box(800, 0, 2000, 1000)),
                                (3, "ORG_B", box(5000, 0, 6000, 1000))],
         "landscape_units": [(11, "Alpha", box(0, 0, 1000, 1000)), (12, "Beta", box(1000, 0, 2000, 600)),
                             (13, "Gamma", box(5000, 0, 6000, 1000))],
         "harvest_areas": [(9, "Important Harvest Area", "ACTIVE", box(0, 0, 300, 300)),
                           (10, "Important Harvest Area", "ACTIVE", box(250, 0, 500, 300)),
                           (11, "Important Harvest Area", "RETIRED", box(0, 0, 2000, 1000))],
         "nation_areas": [(21, "West", box(0, 0, 1000, 1000)), (22, "East", box(1000, 0, 2000, 1000))]}

    def auth(fid, label, issue, expiry, district, shape):
        return (fid, label, "Timber Sale", "T01", "HI", "ACTIVE", issue, expiry, district, shape)

    h["harvest_auth"] = [
        auth(101, "HA1 1", t(2024, 10, 1), t(2028, 9, 30), "DSI", box(200, 100, 400, 200)),
        auth(102, "HA2 1", t(2020, 1, 15), None, "DCR", box(900, 400, 1100, 500)),
        auth(103, "HA3 1", t(2025, 2, 1), t(2025, 12, 1), None, box(900, 100, 1000, 200)),
        auth(104, "HA4 1", t(2025, 8, 31, 10), None, "DSI", box(600, 600, 700, 700)),
        auth(105, "HA5 1", t(2025, 1, 1), None, "DSI", box(1500, 800, 1600, 900)),
        auth(106, "HA6 1", t(2025, 1, 1), None, "DSI", box(5100, 100, 5200, 200)),
        auth(101, "HA1 1", t(2024, 10, 1), t(2028, 9, 30), "DSI", box(200, 100, 400, 200)),  # repeated copy
    ]
    h["harvest_amend"] = [("HA2", "1", t(2023, 1, 1)), ("HA2", "1", t(2024, 11, 1)), ("HA2", "1", t(2025, 3, 1)),
                          ("HA3", "1", t(2025, 2, 6)), ("HA3", "1", t(2025, 6, 1))]
    rl = line((100, 100), (400, 100))

    def road_line(fid, file, editor, geom):
        return (fid, file, "1", t(2020, 1, 1), t(2025, 1, 1), None, None, 1, editor, geom)

    h["road_lines"] = [road_line(201, "RD1", "USER", rl), road_line(202, "RD2", "DataFix", line((1500, 800), (1700, 800))),
                       road_line(203, "RD3", "DATAFIX_1", rl), road_line(204, "RD4", None, rl)]
    # change dates differ per road
    h["road_lines"] = [r[:5] + (c,) + r[6:] for r, c in zip(h["road_lines"], [t(2025, 1, 1), t(2025, 4, 1), t(2025, 1, 1), t(2025, 1, 1)])]

    def section(fid, label, length, award, expiry, district, geom):
        return (fid, label, "1", length, 0, "B13", "Road Permit", "HI", "ACTIVE", award, expiry, district, geom)

    h["road_sections"] = [section(301, "RD1 1", 0.3, t(2025, 1, 20), t(2030, 1, 1), "DSI", rl),
                          section(302, "RD2 1", 0.2, t(2010, 5, 1), None, "DCR", line((1500, 800), (1700, 800))),
                          section(303, "RD3 1", 0.3, t(2025, 1, 20), t(2030, 1, 1), "DSI", rl),
                          section(304, "RD4 1", 0.3, t(2025, 1, 20), t(2030, 1, 1), "DSI", rl)]
    h["special_use_polys"] = [(401, "SU1", "Gravel Pit", "HI", 0, "ACTIVE", "DSI", None, box(1200, 100, 1300, 300))]
    h["special_use_permits"] = [("SU1", t(2024, 9, 1), t(2024, 9, 1), "USER")]
    h["recreation_polys"] = [(501, "RP1", "HI", "Recreation Site", "ACTIVE", t(2025, 8, 31), 2, "DCR", box(50, 50, 150, 150))]
    h["recreation_lines"] = [(601, "RL1", 0.3, "HI", "Trail", "ACTIVE", t(2025, 5, 5), None, "DSI",
                              line((900, 300), (1200, 300)))]
    return h


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("hand_tables")
    for name, rows in tables().items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def ctx(spark, base):
    return ZoneContext(ReportInputs(spark, base), ORG)


def by_label(df):
    return {r["MAP_LABEL"]: r for r in df.collect()}


def test_harvest_report(ctx):
    rows = by_label(RP.harvest_report(ctx.inputs, YEAR, ORG, ctx=ctx))
    assert set(rows) == {"HA1 1", "HA2 1", "HA3 1"}
    want = {"HA1 1": ("South", "Alpha", "New", "4", 2.0, "YES", "9; 10", "West"),
            "HA2 1": ("North", "Alpha; Beta", "Amended", "N/A", 2.0, "NO", None, "East & West"),
            "HA3 1": ("North", "Alpha; Beta", "New", "1", 1.0, "NO", None, "West")}
    for label, (region, lu, status, tenure, area, is_iha, iha, fn) in want.items():
        r = rows[label]
        assert (r["REGION"], r["LANDSCAPE_UNIT"], r["NEW_AMEND"], r["TENURE_LENGTH_YRS"], r["AREA_HA"],
                r["IS_IHA"], r["IHA_ID"], r["FN"]) == (region, lu, status, tenure, area, is_iha, iha, fn)
        assert (r["AGENCY"], r["LEGISLATION"], r["SPATIAL"], r["DID_ENGAGE_OCCUR"]) == \
            ("FOR", "Forest Act and FRPA", "Yes", "Enter Yes or No")
        assert r["AMEND_DATE"] is None and r["LAT_LONG"] is None


def test_road_report(ctx):
    df = RP.road_report(ctx.inputs, YEAR, ORG, ctx=ctx)
    rows = df.collect()
    assert sorted(r["MAP_LABEL"] for r in rows) == ["RD1 1", "RD1 1", "RD2 1"]
    rd1 = [r for r in rows if r["MAP_LABEL"] == "RD1 1"][0]
    assert (rd1["REGION"], rd1["LANDSCAPE_UNIT"], rd1["NEW_AMEND"], rd1["TENURE_LENGTH_YRS"],
            rd1["ROAD_SECTION_LENGTH_KM"], rd1["IS_IHA"], rd1["IHA_ID"], rd1["FN"]) == \
        ("South", "Alpha, Alpha", "New", "5", 0.3, "YES", "9; 10", "West")
    assert rd1["FILE_AMEND_SECTION"] == "RD1 1, Amendment 0, Road Associated: 1"
    rd2 = [r for r in rows if r["MAP_LABEL"] == "RD2 1"][0]
    assert (rd2["REGION"], rd2["LANDSCAPE_UNIT"], rd2["NEW_AMEND"], rd2["TENURE_LENGTH_YRS"], rd2["IS_IHA"],
            rd2["IHA_ID"], rd2["FN"]) == ("North", None, "Amended", "N/A", "NO", None, "East")
    assert df.columns == RP.LAYOUTS["forest_road"]


def test_special_use_and_recreation(ctx):
    su = by_label(RP.special_use_report(ctx.inputs, YEAR, ORG, ctx=ctx))
    assert list(su) == ["SU1"]
    r = su["SU1"]
    assert (r["REGION"], r["LANDSCAPE_UNIT"], r["NEW_AMEND"], r["TENURE_LENGTH_YRS"], r["AREA_HA"], r["IS_IHA"],
            r["FN"], r["ISSUE_DATE"], r["FILE_TYPE_CODE"]) == \
        ("South", "Beta", "New", "N/A", 2.0, "NO", "East", t(2024, 9, 1), None)
    rp = by_label(RP.recreation_area_report(ctx.inputs, YEAR, ORG, ctx=ctx))["RP1"]
    assert (rp["REGION"], rp["LANDSCAPE_UNIT"], rp["NEW_AMEND"], rp["AREA_HA"], rp["IS_IHA"], rp["IHA_ID"], rp["FN"]) == \
        ("North", "Alpha", "Amended", 1.0, "YES", "9", "West")
    rl = by_label(RP.recreation_line_report(ctx.inputs, YEAR, ORG, ctx=ctx))["RL1"]
    assert (rl["REGION"], rl["LANDSCAPE_UNIT"], rl["NEW_AMEND"], rl["LENGTH_KM"], rl["IS_IHA"], rl["FN"]) == \
        ("South", "Alpha; Beta", "Amended", 0.3, "NO", "East & West")


def test_layouts(ctx):
    for dataset in RP.DATASETS:
        df = RP.REPORTS[dataset](ctx.inputs, YEAR, ORG, ctx=ctx)
        assert df.columns == RP.LAYOUTS[dataset]
        assert len(df.columns) == (21 if dataset == "forest_road" else 20)


def test_annual_run_is_idempotent(spark, base, tmp_path):
    out = str(tmp_path / "published")
    first = {(r["DATASET"], r["ROW_COUNT"], r["LABEL_COUNT"]) for r in publish.annual_report_run(spark, base, YEAR, ORG, out).collect()}
    assert first == {("forest_auth", 3, 3), ("forest_road", 3, 2), ("spec_use", 1, 1), ("recr_poly", 1, 1), ("recr_line", 1, 1)}
    publish.annual_report_run(spark, base, YEAR, ORG, out)
    written = spark.read.parquet(sinks.report_path(out, ORG))
    assert written.where("year = 2025 AND dataset = 'forest_auth'").count() == 3
    assert written.where("year = 2025").count() == 9
    features = spark.read.text(sinks.partition_path(out, ORG, YEAR, "forest_auth", "geojson"))
    assert features.count() == 3 and all('"type":"Feature"' in r[0] for r in features.collect())
    empty = publish.annual_report_run(spark, base, 1990, ORG, out)
    assert empty.count() == 0
    assert spark.read.parquet(sinks.report_path(out, ORG)).where("year = 2025").count() == 9
    # two matches of one road make one feature
    assert spark.read.text(sinks.partition_path(out, ORG, YEAR, "forest_road", "geojson")).count() == 2
    # another organization's run leaves this one's tables alone
    other = publish.annual_report_run(spark, base, YEAR, "ORG_B", out)
    assert [r["DATASET"] for r in other.collect()] == ["forest_auth"]
    assert spark.read.parquet(sinks.report_path(out, ORG)).where("year = 2025").count() == 9


def test_emptied_report_replaces_the_earlier_one(spark, tmp_path):
    out = str(tmp_path)
    report = spark.createDataFrame([("A",), ("A",), (None,)], "MAP_LABEL string")
    assert sinks.publish_report(report, out, ORG, YEAR, "forest_auth")[1:] == (3, 1)
    sinks.publish_report(report, out, ORG, YEAR, "spec_use")
    assert sinks.publish_report(report.where("false"), out, ORG, YEAR, "forest_auth")[1:] == (0, 0)
    left = spark.read.parquet(sinks.report_path(out, ORG))
    assert [(r["dataset"], r["count"]) for r in left.groupBy("dataset").count().collect()] == [("spec_use", 3)]


def test_one_road_row_and_feature_per_label(spark, ctx, base, tmp_path):
    every = RP.road_report(ctx.inputs, YEAR, ORG, ctx=ctx).collect()
    once = RP.road_report_by_label(ctx.inputs, YEAR, ORG, ctx=ctx).collect()
    assert [r["MAP_LABEL"] for r in once] == ["RD1 1", "RD2 1"] and all(r in every for r in once)
    feats = {(r["DATASET"], r["MAP_LABEL"]): r for r in publish.annual_feature_export(spark, base, YEAR, ORG, str(tmp_path)).collect()}
    assert set(feats) == {("forest_auth", "HA1 1"), ("forest_auth", "HA2 1"), ("forest_auth", "HA3 1"), ("forest_road", "RD1 1"),
                          ("forest_road", "RD2 1"), ("spec_use", "SU1"), ("recr_poly", "RP1"), ("recr_line", "RL1")}
    assert feats["forest_road", "RD1 1"]["N_VERTICES"] == 2 and feats["forest_road", "RD1 1"]["IHA_ID"] == "9; 10"


def test_road_zone_tags(spark, base):
    rows = {r["MAP_LABEL"]: tuple(r)[1:] for r in RP.run_road_zone_tags(spark, base, ORG).collect()}
    assert rows == {"RD1 1": ("Alpha, Alpha", "9; 10", "YES", "West"), "RD2 1": (None, None, "NO", "East")}


def test_year_is_filtered_before_shapes_are_decoded(ctx):
    plan = RP.harvest_issued_or_amended(ctx.inputs, YEAR)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Join LeftOuter")  # printed from the top down


def test_backfill_resumes(spark, base, tmp_path):
    out = str(tmp_path / "published")
    once = publish.multi_year_backfill(spark, base, 2024, 2025, ORG, out)
    again = publish.multi_year_backfill(spark, base, 2024, 2025, ORG, out)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    assert once.where("YEAR = 2025").count() == 3


def test_all_organizations_in_one_job(spark, base, ctx):
    from boreal.plans.report_views import harvest_report_all_orgs

    cols = ["MAP_LABEL", "REGION", "LANDSCAPE_UNIT", "NEW_AMEND", "TENURE_LENGTH_YRS", "AREA_HA", "IHA_ID", "FN"]
    every = harvest_report_all_orgs(spark, base, YEAR)
    one = RP.harvest_report(ctx.inputs, YEAR, ORG, ctx=ctx).select(*cols)
    assert sorted(map(tuple, every.where(f"ORGANIZATION = '{ORG}'").select(*cols).collect()), key=repr) == \
        sorted(map(tuple, one.collect()), key=repr)
    # HA6 lies in ORG_B's area and in unit Gamma, which meets that area
    assert [r.MAP_LABEL for r in every.where("ORGANIZATION = 'ORG_B'").collect()] == ["HA6 1"]


def test_iha_group_exposure(spark, base):
    from boreal.plans.report_views import iha_group_exposure

    rows = iha_group_exposure(spark, base, YEAR, ORG).collect()
    # IHAs 9 and 10 overlap, so they form one group; HA1 touches both and counts once
    assert [(r.GROUP_ID, r.GROUP_SIZE, r.IHAS_TOUCHED, r.LABELS, r.AREA_HA_TOTAL) for r in rows] == [(9, 2, 2, 1, 2.0)]


def test_annual_run_rejects_other_srid(spark, base, tmp_path):
    from boreal.sources.tables import SridMismatch

    with pytest.raises(SridMismatch):
        publish.annual_report_run(spark, base, YEAR, ORG, str(tmp_path / "out"), zone_srids={"landscape_units": 4326})


def test_geojson_export(spark, base, tmp_path):
    import json

    out = str(tmp_path / "pub")
    rows = {r.MAP_LABEL: r for r in publish.report_geojson_export(spark, base, YEAR, ORG, out).collect()}
    assert set(rows) == {"HA1 1", "HA2 1", "HA3 1"}
    assert rows["HA1 1"].ISSUE_DATE == "2024-10-01 00:00:00" and rows["HA1 1"].N_VERTICES == 5
    assert -14_100_000 < rows["HA1 1"].XMIN < rows["HA1 1"].XMAX < -13_000_000
    lines = [r[0] for r in spark.read.text(sinks.partition_path(out, ORG, YEAR, "forest_auth", "geojson")).collect()]
    feats = [json.loads(x) for x in lines]
    assert len(feats) == 3 and all(f["type"] == "Feature" and f["geometry"]["type"] == "Polygon" for f in feats)
    ha1 = [f for f in feats if f["properties"]["MAP_LABEL"] == "HA1 1"][0]
    xs = [p[0] for p in ha1["geometry"]["coordinates"][0]]
    assert min(xs) == pytest.approx(rows["HA1 1"].XMIN) and ha1["properties"]["LAT_LONG"] is None
    # a rerun replaces the year's files instead of adding to them
    publish.report_geojson_export(spark, base, YEAR, ORG, out)
    assert spark.read.text(sinks.partition_path(out, ORG, YEAR, "forest_auth", "geojson")).count() == 3
