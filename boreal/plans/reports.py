"""The five yearly authorization reports and the zone tags they share.

Attribute and year filters come first (pushed into the Parquet scan), and only what is left is
decoded. Then follow one spatial tagging pass against the consultation areas, qualifying landscape
units and important harvest areas, per-label roll-ups and one overlay of each label's chosen
geometry with the nation areas. Steps that several branches read are checkpointed once.

Column layouts follow the report templates: REGION, LANDSCAPE_UNIT, MAP_LABEL, [extra],
AGENCY, LEGISLATION, <description>, FILE_STATUS_CODE, FILE_TYPE_CODE, NEW_AMEND, <date>,
TENURE_LENGTH_YRS, <measure>, SPATIAL, LAT_LONG, IS_IHA, IHA_ID, DID_ENGAGE_OCCUR,
IF_NO_ENGAGE, FN, AMEND_DATE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import rules as R
from ..operators.rollup import distinct_sorted_join, first_per_key, ids_with_placeholder, repeated_sorted_join
from ..session import cut_lineage
from ..sources import sinks
from ..sources.tables import decoded, usable
from .context import ReportInputs, ZoneContext, nation_overlaps, tag_features
from ..operators import spatial as SP

DATASETS = ("forest_auth", "forest_road", "spec_use", "recr_poly", "recr_line")


def report_columns(extra: list[str], description: str, date: str, measure: str) -> list[str]:
    return (["REGION", "LANDSCAPE_UNIT", "MAP_LABEL"] + extra
            + ["AGENCY", "LEGISLATION", description, "FILE_STATUS_CODE", "FILE_TYPE_CODE",
               "NEW_AMEND", date, "TENURE_LENGTH_YRS", measure, "SPATIAL", "LAT_LONG", "IS_IHA",
               "IHA_ID", "DID_ENGAGE_OCCUR", "IF_NO_ENGAGE", "FN", "AMEND_DATE"])


LAYOUTS = {
    "forest_auth": report_columns([], "FILE_TYPE_DESCRIPTION", "ISSUE_DATE", "AREA_HA"),
    "spec_use": report_columns([], "FILE_TYPE_DESCRIPTION", "ISSUE_DATE", "AREA_HA"),
    "forest_road": report_columns(["FILE_AMEND_SECTION"], "FILE_TYPE_DESCRIPTION", "ENTRY_TIMESTAMP",
                                  "ROAD_SECTION_LENGTH_KM"),
    "recr_poly": report_columns([], "PROJECT_TYPE", "ENTRY_TIMESTAMP", "AREA_HA"),
    "recr_line": report_columns([], "PROJECT_TYPE", "ENTRY_TIMESTAMP", "LENGTH_KM"),
}


def add_constants(df: DataFrame, keep_amend_date: bool = False) -> DataFrame:
    """Template constants; LAT_LONG and IF_NO_ENGAGE are blank, AMEND_DATE is blanked."""
    cols = {
        "AGENCY": F.lit(R.AGENCY), "LEGISLATION": F.lit(R.LEGISLATION),
        "SPATIAL": F.lit(R.SPATIAL_FLAG), "DID_ENGAGE_OCCUR": F.lit(R.ENGAGE_PROMPT),
        "LAT_LONG": F.lit(None).cast("string"), "IF_NO_ENGAGE": F.lit(None).cast("string"),
    }
    if not keep_amend_date or "AMEND_DATE" not in df.columns:
        cols["AMEND_DATE"] = F.lit(None).cast("timestamp_ntz")
    return df.withColumns(cols)


def conform(df: DataFrame, dataset: str, keep_geom: bool = False) -> DataFrame:
    """Select the dataset's template columns in order, sorted by label (nulls last).
    ``keep_geom`` also keeps each label's chosen geometry as ``geom`` (for export)."""
    cols = LAYOUTS[dataset] + (["geom"] if keep_geom else [])
    return df.select(*cols).orderBy(F.col("MAP_LABEL").asc_nulls_last())


def label_tags(qual: DataFrame, tags: DataFrame, ctx: ZoneContext, label: str = "map_label",
               geom: str = "geom") -> DataFrame:
    """Per non-null label: LANDSCAPE_UNIT, IHA_ID, IS_IHA and FN.

    ``qual`` holds the qualifying rows (feature_id, label, geom); ``tags`` the zone pairs
    from :func:`tag_features`. Landscape units and IHAs are rolled up over all qualifying
    rows; FN comes from the overlay of the lowest-feature_id row only.
    """
    rows = qual.where(F.col(label).isNotNull()).select("feature_id", label)
    lu = (rows.join(tags.where(F.col("layer") == "lu"), "feature_id")
          .groupBy(label).agg(distinct_sorted_join(F.col("zone_name"), R.LU_SEP).alias("LANDSCAPE_UNIT")))
    iha = (rows.join(tags.where(F.col("layer") == "iha").select("feature_id", "zone_id"), "feature_id", "left")
           .groupBy(label).agg(ids_with_placeholder("zone_id", R.IHA_SEP).alias("IHA_ID")))
    first = first_per_key(qual.where(F.col(label).isNotNull()).select(label, "feature_id", geom),
                          label, "feature_id")
    fn = (nation_overlaps(first, ctx, measured=False).join(first.select("feature_id", label), "feature_id")
          .groupBy(label).agg(distinct_sorted_join(F.col("fn_area"), R.FN_SEP).alias("FN")))
    return (rows.select(label).distinct().join(lu, label, "left").join(iha, label, "left")
            .join(fn, label, "left").withColumn("IS_IHA", R.overlap_flag("IHA_ID")))


def qualifying_polygons(feats: DataFrame, ctx: ZoneContext) -> tuple[DataFrame, DataFrame]:
    """Features meeting the AOI and a qualifying landscape unit, and their zone pairs.

    The year's candidate features, their zone pairs and the qualifying rows are each written
    once to the checkpoint folder: every later branch (roll-ups, first row per label, nation
    overlay) reads these instead of scanning and decoding the source table again."""
    feats = cut_lineage(feats)
    tags = cut_lineage(tag_features(feats, ctx))
    hit = tags.where(F.col("layer").isin("aoi", "lu")).groupBy("feature_id").agg(
        F.max(F.when(F.col("layer") == "aoi", 1).otherwise(0)).alias("in_aoi"),
        F.max(F.when(F.col("layer") == "lu", 1).otherwise(0)).alias("in_lu"))
    ok = hit.where((F.col("in_aoi") == 1) & (F.col("in_lu") == 1)).select("feature_id")
    return cut_lineage(feats.join(ok, "feature_id", "left_semi")), tags


def finish_label_report(qual: DataFrame, tags: DataFrame, ctx: ZoneContext, attrs: list[str],
                        measure: str | None) -> DataFrame:
    """One row per qualifying label (null labels form one row with null tags): attributes of
    the lowest-feature_id row, the label's tags, constants. ``measure`` names the area
    column to compute from that row's geometry."""
    first = first_per_key(qual.select("map_label", "feature_id", "geom", *attrs), "map_label", "feature_id")
    if measure:
        first = first.withColumn(measure, F.round(G.area_m2("geom") / 10000.0, 2))
    tags_by_label = label_tags(qual, tags, ctx)
    out = first.join(tags_by_label, "map_label", "left")
    out = out.withColumn("IS_IHA", R.overlap_flag("IHA_ID")).withColumnRenamed("map_label", "MAP_LABEL")
    return add_constants(out)


# ---------------------------------------------------------------------------------------
# Harvest authorizations
# ---------------------------------------------------------------------------------------

def first_amendment_by_label(amend: DataFrame, year: int) -> DataFrame:
    """Earliest amendment dated inside the reporting year, per amendment label. Dates outside
    the year are ignored even when earlier. A grouped min: partial aggregation keeps a hot
    file's state at one value per label."""
    return (amend.where(R.in_reporting_year("amend_status_date", year))
            .groupBy(R.amendment_label("forest_file_id", "cutting_permit_id").alias("_amend_label"))
            .agg(F.min("amend_status_date").alias("AMEND_DATE")))


def harvest_issued_or_amended(inputs: ReportInputs, year: int, with_geometry: bool = True) -> DataFrame:
    """Active harvest features whose label was first amended in the year, or, with no such
    amendment, issued in it, with AMEND_DATE and NEW_AMEND. Repeated copies of a feature are
    kept when ``with_geometry`` (label roll-ups are set-based, so they change nothing, and
    no geometry is shuffled to remove them); otherwise one row per feature_id."""
    am = first_amendment_by_label(inputs.table("harvest_amend"), year)
    a = inputs.table("harvest_auth").where(F.col("life_cycle_status_code") == R.ACTIVE)
    a = a.join(am, a["map_label"] == am["_amend_label"], "left").drop("_amend_label")
    a = a.where(F.col("AMEND_DATE").isNotNull() | R.in_reporting_year("issue_date", year))
    if with_geometry:
        a = decoded(a, "harvest_auth")
    else:
        # repeated rows of a feature are identical copies
        a = a.dropDuplicates(["feature_id"])
    return a.withColumn("NEW_AMEND", R.harvest_status("issue_date", "AMEND_DATE"))


def harvest_report(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                   ctx: ZoneContext | None = None, keep_geom: bool = False) -> DataFrame:
    """Harvest authorizations in the organization's consultation area issued or first
    amended in the reporting year; one row per label."""
    ctx = ctx or inputs.context(organization)
    feats = harvest_issued_or_amended(inputs, year).withColumns({
        "REGION": R.region_of("admin_district_code"),
        "TENURE_LENGTH_YRS": R.tenure_label(R.tenure_years("issue_date", "current_expiry_date_calc")),
    }).select("feature_id", "map_label", "geom", "REGION", "TENURE_LENGTH_YRS", "NEW_AMEND",
              F.col("file_type_description").alias("FILE_TYPE_DESCRIPTION"),
              F.col("file_status_code").alias("FILE_STATUS_CODE"),
              F.col("file_type_code").alias("FILE_TYPE_CODE"),
              F.col("issue_date").alias("ISSUE_DATE"))
    qual, tags = qualifying_polygons(feats, ctx)
    attrs = ["REGION", "TENURE_LENGTH_YRS", "NEW_AMEND", "FILE_TYPE_DESCRIPTION", "FILE_STATUS_CODE",
             "FILE_TYPE_CODE", "ISSUE_DATE"]
    return conform(finish_label_report(qual, tags, ctx, attrs, "AREA_HA"), "forest_auth", keep_geom)


def report_zone_tags(inputs: ReportInputs, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Zone tags of every active harvest label in the consultation area (no year filter)."""
    ctx = inputs.context(organization)
    feats = (usable(inputs.spatial("harvest_auth")).where(F.col("life_cycle_status_code") == R.ACTIVE)
             .select("feature_id", "map_label", "geom"))
    qual, tags = qualifying_polygons(feats, ctx)
    return label_tags(qual, tags, ctx).select(
        F.col("map_label").alias("MAP_LABEL"), "LANDSCAPE_UNIT", "IHA_ID", "IS_IHA", "FN")


# ---------------------------------------------------------------------------------------
# Special use permits and recreation sites
# ---------------------------------------------------------------------------------------

def special_use_report(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                       ctx: ZoneContext | None = None, keep_geom: bool = False) -> DataFrame:
    """Special use permits entered in the year (by an editor passing the data-fix rule)
    whose polygons lie in the consultation area."""
    ctx = ctx or inputs.context(organization)
    permits = (inputs.table("special_use_permits")
               .where(R.passes_editor_rule("update_userid") & R.in_reporting_year("entry_timestamp", year))
               .groupBy(F.col("forest_file_id").alias("map_label"))
               .agg(F.min("entry_timestamp").alias("ISSUE_DATE")))
    polys = inputs.table("special_use_polys").where(
        (F.col("life_cycle_status_code") == R.ACTIVE) & F.col("retirement_date").isNull())
    feats = decoded(polys.join(permits, "map_label"), "special_use_polys").select(
        "feature_id", "map_label", "geom", "ISSUE_DATE",
        R.region_of("admin_district_code").alias("REGION"),
        F.col("special_use_description").alias("FILE_TYPE_DESCRIPTION"),
        F.col("file_status_code").alias("FILE_STATUS_CODE"),
        F.lit(None).cast("string").alias("FILE_TYPE_CODE"),
        R.counter_status("amendment_id").alias("NEW_AMEND"),
        F.lit("N/A").alias("TENURE_LENGTH_YRS"))
    qual, tags = qualifying_polygons(feats, ctx)
    attrs = ["REGION", "TENURE_LENGTH_YRS", "NEW_AMEND", "FILE_TYPE_DESCRIPTION", "FILE_STATUS_CODE",
             "FILE_TYPE_CODE", "ISSUE_DATE"]
    return conform(finish_label_report(qual, tags, ctx, attrs, "AREA_HA"), "spec_use", keep_geom)


def _recreation_report(inputs, year, organization, ctx, table, district, dataset, measure, keep_geom=False):
    ctx = ctx or inputs.context(organization)
    src = decoded(inputs.table(table).where(
        (F.col("life_cycle_status_code") == R.ACTIVE) & R.in_reporting_year("project_established_date", year)), table)
    cols = ["feature_id", "map_label", "geom",
            F.col("project_established_date").alias("ENTRY_TIMESTAMP"),
            R.region_of(district).alias("REGION"),
            F.col("project_type").alias("PROJECT_TYPE"),
            F.col("file_status_code").alias("FILE_STATUS_CODE"),
            F.lit(None).cast("string").alias("FILE_TYPE_CODE"),
            R.counter_status("amendment_id").alias("NEW_AMEND"),
            F.lit("N/A").alias("TENURE_LENGTH_YRS")]
    attrs = ["ENTRY_TIMESTAMP", "REGION", "PROJECT_TYPE", "FILE_STATUS_CODE", "FILE_TYPE_CODE",
             "NEW_AMEND", "TENURE_LENGTH_YRS"]
    if measure == "LENGTH_KM":
        cols.append(F.col("feature_length").alias("LENGTH_KM"))
        attrs.append("LENGTH_KM")
    feats = src.select(*cols)
    qual, tags = qualifying_polygons(feats, ctx)
    return conform(finish_label_report(qual, tags, ctx, attrs, "AREA_HA" if measure == "AREA_HA" else None),
                   dataset, keep_geom)


def recreation_area_report(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                           ctx: ZoneContext | None = None, keep_geom: bool = False) -> DataFrame:
    """Recreation site polygons established in the year inside the consultation area."""
    return _recreation_report(inputs, year, organization, ctx, "recreation_polys",
                              "geographic_district_code", "recr_poly", "AREA_HA", keep_geom)


def recreation_line_report(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                           ctx: ZoneContext | None = None, keep_geom: bool = False) -> DataFrame:
    """Recreation trails established in the year inside the consultation area; the length
    is the stored one and nations are those sharing positive length with the trail."""
    return _recreation_report(inputs, year, organization, ctx, "recreation_lines",
                              "district_code", "recr_line", "LENGTH_KM", keep_geom)


# ---------------------------------------------------------------------------------------
# Roads
# ---------------------------------------------------------------------------------------

def road_section_units(inputs: ReportInputs, ctx: ZoneContext, sections: DataFrame | None = None) -> DataFrame:
    """Per section label: landscape units crossed by its section geometries (any status),
    counting one entry per (section row, unit meeting it, AOI polygon meeting that unit).
    Returns (map_label, LANDSCAPE_UNIT, N_ENTRIES); names sorted with repeats, ', '-joined."""
    z = inputs.zones
    unit_aoi = ctx.unit_aoi
    units = z.units.join(unit_aoi.select("zone_id"), "zone_id", "left_semi")
    if sections is None:
        sections = inputs.spatial("road_sections")
    sections = usable(sections.where(F.col("map_label").isNotNull())).select(
        F.col("feature_id").alias("section_id"), "map_label", "geom")
    pairs = SP.spatial_pairs(sections, SP.zone_frame(units, [], "u"), right_geom="ugeom", right_key="u_id",
                             right_small=inputs.small("landscape_units"))
    entries = (pairs.join(unit_aoi.withColumnRenamed("zone_id", "u_id"), "u_id")
               .select("map_label", "unit_name", "n_aoi"))
    # one entry per AOI polygon meeting the unit: weight by n_aoi instead of repeating rows
    return repeated_sorted_join(entries, "map_label", "unit_name", R.ROAD_LU_SEP, "LANDSCAPE_UNIT",
                                count_out="N_ENTRIES", weight="n_aoi")


def road_matches(inputs: ReportInputs, year: int | None, ctx: ZoneContext) -> DataFrame:
    """Kept road matches: line meeting an AOI polygon x section row with the line's label x
    IHA meeting the section geometry (or none). Without a ``year``, matches of any date.

    Lines and sections meet on their labels without their shapes; each shape that is left is
    then decoded and tested once, however many matches it has."""
    lines = inputs.table("road_lines").where(
        F.col("retirement_date").isNull() & R.passes_editor_rule("update_userid"))
    lines = lines.select(F.col("feature_id").alias("line_id"),
                         R.road_label("forest_file_id", "road_section_id").alias("map_label"),
                         "change_timestamp4", "entry_timestamp")
    sections = inputs.table("road_sections").where(F.col("life_cycle_status_code") == R.ACTIVE)
    sections = sections.select(F.col("feature_id").alias("section_id"), "map_label", "road_section_id",
                               "road_section_length", "amendment_id", "file_type_code", "file_type_description",
                               "file_status_code", "award_date", "expiry_date", "geographic_district_code")
    joined = lines.join(sections, "map_label")
    if year is not None:
        joined = joined.where(R.in_reporting_year("change_timestamp4", year) | R.in_reporting_year("award_date", year))
    joined = cut_lineage(joined)
    aoi = SP.zone_frame(ctx.aoi, [], "a")
    line_aoi = SP.spatial_pairs(shapes(inputs, "road_lines", joined, "line_id"), aoi, right_geom="ageom", right_key="a_id",
                                right_small=ctx.inputs.small("consultation_areas")).select("line_id", "a_id")
    met = cut_lineage(joined.join(line_aoi, "line_id"))
    sec_iha = SP.spatial_pairs(shapes(inputs, "road_sections", met, "section_id"), SP.zone_frame(ctx.iha, [], "h"),
                               right_geom="hgeom", right_key="h_id",
                               right_small=ctx.inputs.small("harvest_areas")).select(
        "section_id", F.col("h_id").alias("iha_id"))
    return met.join(sec_iha, "section_id", "left")


def shapes(inputs: ReportInputs, table: str, rows: DataFrame, key: str) -> DataFrame:
    """(``key``, geom) once for every feature of ``table`` that ``rows`` name in ``key``."""
    found = inputs.table(table).withColumnRenamed("feature_id", key).join(rows.select(key).distinct(), key, "left_semi")
    return decoded(found, table).select(key, "geom").dropDuplicates([key])


def road_label_tags(inputs: ReportInputs, ctx: ZoneContext, matches: DataFrame) -> DataFrame:
    """(map_label, LANDSCAPE_UNIT, IHA_ID, IS_IHA, FN) for every label with a match."""
    iha = matches.groupBy("map_label").agg(ids_with_placeholder("iha_id", R.IHA_SEP).alias("IHA_ID"))
    sections = decoded(inputs.table("road_sections").join(iha, "map_label", "left_semi"), "road_sections")
    lu = road_section_units(inputs, ctx, sections).select("map_label", "LANDSCAPE_UNIT")
    first_line = matches.groupBy("map_label").agg(F.min("line_id").alias("line_id"))
    fn = (nation_overlaps(shapes(inputs, "road_lines", first_line, "line_id"), ctx, key="line_id", measured=False)
          .join(first_line, "line_id")
          .groupBy("map_label").agg(distinct_sorted_join(F.col("fn_area"), R.FN_SEP).alias("FN")))
    return (iha.join(lu, "map_label", "left").join(fn, "map_label", "left")
            .withColumn("IS_IHA", R.overlap_flag("IHA_ID")))


def road_rows(inputs: ReportInputs, year: int, ctx: ZoneContext) -> DataFrame:
    """The road report's columns for every kept match, and the match's line_id and section_id."""
    m = cut_lineage(road_matches(inputs, year, ctx))
    out = m.select(
        "map_label", "line_id", "section_id",
        R.region_of("geographic_district_code").alias("REGION"),
        R.file_amend_section("map_label", "amendment_id", "road_section_id").alias("FILE_AMEND_SECTION"),
        F.col("file_type_description").alias("FILE_TYPE_DESCRIPTION"),
        F.col("file_status_code").alias("FILE_STATUS_CODE"),
        F.col("file_type_code").alias("FILE_TYPE_CODE"),
        R.road_status("award_date", "change_timestamp4").alias("NEW_AMEND"),
        F.col("entry_timestamp").alias("ENTRY_TIMESTAMP"),
        R.tenure_label(R.tenure_years("award_date", "expiry_date")).alias("TENURE_LENGTH_YRS"),
        F.col("road_section_length").alias("ROAD_SECTION_LENGTH_KM"),
    ).join(road_label_tags(inputs, ctx, m), "map_label", "left")
    return add_constants(out.withColumnRenamed("map_label", "MAP_LABEL"))


def road_report(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                ctx: ZoneContext | None = None) -> DataFrame:
    """Road sections awarded or changed in the year whose lines meet the consultation area:
    one row per kept match, repeats kept (a line meeting two AOI polygons, a label with two
    section rows and a section meeting two IHAs all multiply rows)."""
    return conform(road_rows(inputs, year, ctx or inputs.context(organization)), "forest_road")


def one_road_row_per_label(inputs: ReportInputs, rows: DataFrame, keep_geom: bool = False) -> DataFrame:
    """Of :func:`road_rows`, each label's row with the lowest line and then section id;
    ``keep_geom`` adds that line's shape."""
    first = first_per_key(rows.withColumn("match", F.struct("line_id", "section_id")), "MAP_LABEL", "match")
    if keep_geom:
        first = first.join(shapes(inputs, "road_lines", first, "line_id"), "line_id", "left")
    return conform(first, "forest_road", keep_geom)


def road_report_by_label(inputs: ReportInputs, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                         ctx: ZoneContext | None = None, keep_geom: bool = False) -> DataFrame:
    """The road report with one row per label, so that a road in several consultation areas,
    sections or harvest areas counts once. The tags still cover all its matches."""
    rows = cut_lineage(road_rows(inputs, year, ctx or inputs.context(organization)))
    return one_road_row_per_label(inputs, rows, keep_geom)


REPORTS = {
    "forest_auth": harvest_report,
    "forest_road": road_report,
    "spec_use": special_use_report,
    "recr_poly": recreation_area_report,
    "recr_line": recreation_line_report,
}
BY_LABEL = REPORTS | {"forest_road": road_report_by_label}  # these can keep each label's shape


# ---------------------------------------------------------------------------------------
# Entry points taking (spark, folder): one report for one organization and year
# ---------------------------------------------------------------------------------------

DEFAULT_YEAR = 2024


def publish(spark, base: str, year: int, organization: str, dataset: str) -> DataFrame:
    """Build a report, write its table for the organization and year, and return it."""
    report = REPORTS[dataset](ReportInputs(spark, base), year, organization)
    return sinks.publish_report(report, sinks.output_root(spark), organization, year, dataset)[0]


def run_harvest_report(spark, base: str, year: int = DEFAULT_YEAR,
                       organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return publish(spark, base, year, organization, "forest_auth")


def run_road_report(spark, base: str, year: int = DEFAULT_YEAR,
                    organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return publish(spark, base, year, organization, "forest_road")


def run_special_use_report(spark, base: str, year: int = DEFAULT_YEAR,
                           organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return publish(spark, base, year, organization, "spec_use")


def run_recreation_area_report(spark, base: str, year: int = DEFAULT_YEAR,
                               organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return publish(spark, base, year, organization, "recr_poly")


def run_recreation_line_report(spark, base: str, year: int = DEFAULT_YEAR,
                               organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return publish(spark, base, year, organization, "recr_line")


def run_road_report_by_label(spark, base: str, year: int = DEFAULT_YEAR,
                             organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return road_report_by_label(ReportInputs(spark, base), year, organization)


def run_road_zone_tags(spark, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Zone tags of every road label in the consultation area (no year filter)."""
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)
    tags = road_label_tags(inputs, ctx, cut_lineage(road_matches(inputs, None, ctx)))
    return tags.select(F.col("map_label").alias("MAP_LABEL"), "LANDSCAPE_UNIT", "IHA_ID", "IS_IHA", "FN")


def run_report_zone_tags(spark, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    return report_zone_tags(ReportInputs(spark, base), organization)


def run_harvest_issued_or_amended(spark, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Active harvest features issued or first amended in the year, without a spatial test."""
    df = harvest_issued_or_amended(ReportInputs(spark, base), year, with_geometry=False)
    return df.select(F.col("feature_id").alias("FEATURE_ID"), F.col("map_label").alias("MAP_LABEL"),
                     F.col("issue_date").alias("ISSUE_DATE"), "AMEND_DATE", "NEW_AMEND")


def run_road_section_landscape_units(spark, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Per section label, the landscape units its section geometries cross inside the
    organization's consultation area, repeats kept as the road report lists them."""
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)
    return road_section_units(inputs, ctx).withColumnRenamed("map_label", "MAP_LABEL")


# Checking SQL (DuckDB dialect) used by the tests to check harvest_issued_or_amended;
# {lo} and {hi} are the reporting-year bounds.
HARVEST_ISSUED_OR_AMENDED_SQL = """
WITH am AS (
  SELECT forest_file_id || ' ' || coalesce(cutting_permit_id, '') AS label, MIN(amend_status_date) AS d
  FROM harvest_amend WHERE amend_status_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}' GROUP BY 1),
h AS (SELECT DISTINCT feature_id, map_label, issue_date FROM harvest_auth WHERE life_cycle_status_code = 'ACTIVE')
SELECT feature_id AS FEATURE_ID, map_label AS MAP_LABEL, issue_date AS ISSUE_DATE, am.d AS AMEND_DATE,
       CASE WHEN am.d > issue_date + INTERVAL 5 DAY THEN 'Amended' ELSE 'New' END AS NEW_AMEND
FROM h LEFT JOIN am ON h.map_label = am.label
WHERE am.d IS NOT NULL OR issue_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'
"""
