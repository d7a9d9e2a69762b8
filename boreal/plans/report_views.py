"""Summaries built on the yearly reports: per nation, per IHA, per landscape unit, tenure
distribution, road length by region, year-over-year changes, and the harvest report for every
organization in one job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import rules as R
from ..operators import spatial as SP
from ..operators.rollup import distinct_sorted_join, first_per_key, ids_with_placeholder
from ..session import cut_lineage
from . import reports as RP
from .context import ReportInputs, nation_overlaps, nation_pairs

Y = RP.DEFAULT_YEAR
O = R.DEFAULT_ORGANIZATION


def _reports(spark, base, year, organization, datasets, keep_geom=False) -> dict:
    """The named yearly reports, built from parallel driver threads (each report's
    materialized stages run as separate, independent Spark jobs). ``keep_geom`` gives one row
    per label with its shape, also for roads."""
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)

    def build(d):
        if keep_geom:
            return RP.BY_LABEL[d](inputs, year, organization, ctx=ctx, keep_geom=True)
        return RP.REPORTS[d](inputs, year, organization, ctx=ctx)

    with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
        return dict(zip(datasets, pool.map(build, datasets)))


def authorizations_per_nation(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Per nation and polygon report: labels overlapping the nation and their total area."""
    reps = _reports(spark, base, year, organization, ("forest_auth", "spec_use", "recr_poly"))
    rows = [df.select(F.lit(d).alias("DATASET"), "MAP_LABEL", "AREA_HA",
                      F.explode(F.split(F.col("FN"), R.FN_SEP, -1)).alias("FN_AREA"))
            for d, df in reps.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("FN_AREA", "DATASET").agg(
        F.count_distinct("MAP_LABEL").alias("LABELS"), F.sum("AREA_HA").alias("AREA_HA_TOTAL"))


def iha_exposure(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Per important harvest area named in the year's harvest report: its labels, their total
    area and the earliest issue date."""
    rep = _reports(spark, base, year, organization, ("forest_auth",))["forest_auth"]
    ids = rep.select("MAP_LABEL", "AREA_HA", "ISSUE_DATE",
                     F.explode(F.split(F.col("IHA_ID"), R.IHA_SEP, -1)).alias("id")).where(F.col("id") != "0")
    return ids.groupBy(F.col("id").cast("long").alias("IHA_ID")).agg(
        F.count_distinct("MAP_LABEL").alias("LABELS"), F.sum("AREA_HA").alias("AREA_HA_TOTAL"),
        F.min("ISSUE_DATE").alias("FIRST_ISSUE"))


def landscape_unit_activity(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Labels per landscape unit and report in the year (a road repeated in its list or over
    rows counts once)."""
    reps = _reports(spark, base, year, organization, RP.DATASETS)
    rows = []
    for d, df in reps.items():
        sep = R.ROAD_LU_SEP if d == "forest_road" else R.LU_SEP
        rows.append(df.select(F.lit(d).alias("DATASET"), "MAP_LABEL",
                              F.explode(F.split(F.col("LANDSCAPE_UNIT"), sep, -1)).alias("LANDSCAPE_UNIT")))
    return reduce(DataFrame.unionByName, rows).groupBy("LANDSCAPE_UNIT", "DATASET").agg(
        F.count_distinct("MAP_LABEL").alias("LABELS"))


def tenure_length_distribution(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Labels per stated tenure length in the year's harvest and road reports."""
    reps = _reports(spark, base, year, organization, ("forest_auth", "forest_road"))
    rows = [df.select(F.lit(d).alias("DATASET"), "MAP_LABEL", "TENURE_LENGTH_YRS") for d, df in reps.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("DATASET", "TENURE_LENGTH_YRS").agg(
        F.count_distinct("MAP_LABEL").alias("LABELS"))


def road_length_by_region(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Stored length of the road sections taking part in the year's road report, by region,
    each section counted once despite the report's repeated rows."""
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)
    m = RP.road_matches(inputs, year, ctx).select(
        "section_id", "map_label", "road_section_length", "geographic_district_code").dropDuplicates(["section_id"])
    return m.groupBy(R.region_of("geographic_district_code").alias("REGION")).agg(
        F.count_distinct("section_id").alias("SECTIONS"), F.count_distinct("map_label").alias("LABELS"),
        F.sum("road_section_length").alias("LENGTH_KM"))


def _two_years(spark, base, year, organization):
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)
    now = RP.harvest_report(inputs, year, organization, ctx=ctx).where(F.col("MAP_LABEL").isNotNull())
    before = RP.harvest_report(inputs, year - 1, organization, ctx=ctx).where(F.col("MAP_LABEL").isNotNull())
    return now, before


def new_labels_since_last_year(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Harvest labels reported this year that last year's report did not have."""
    now, before = _two_years(spark, base, year, organization)
    return now.join(before.select("MAP_LABEL"), "MAP_LABEL", "left_anti").select("MAP_LABEL", "NEW_AMEND", "ISSUE_DATE")


def harvest_report_history_diff(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Labels in both this and last year's harvest report whose zone tags or status changed."""
    now, before = _two_years(spark, base, year, organization)
    fields = {"LU_CHANGED": "LANDSCAPE_UNIT", "IHA_CHANGED": "IHA_ID", "FN_CHANGED": "FN", "STATUS_CHANGED": "NEW_AMEND"}
    a = now.select("MAP_LABEL", *[F.col(c).alias(f"a_{c}") for c in fields.values()])
    b = before.select("MAP_LABEL", *[F.col(c).alias(f"b_{c}") for c in fields.values()])
    j = a.join(b, "MAP_LABEL")
    flags = [(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(k) for k, c in fields.items()]
    out = j.select("MAP_LABEL", *flags)
    return out.where(reduce(lambda x, y: x | y, [F.col(k) for k in fields]))


def harvest_report_all_orgs(spark: SparkSession, base: str, year: int = Y) -> DataFrame:
    """The yearly harvest report for every organization with a consultation area, in one job.

    Features are tested once against all consultation areas, all landscape units and the
    important harvest areas; organizations only enter as a grouping key, so the work does not
    multiply with the number of organizations."""
    inputs = ReportInputs(spark, base)
    z = inputs.zones
    feats = RP.harvest_issued_or_amended(inputs, year).select(
        "feature_id", "map_label", "geom", "NEW_AMEND",
        R.region_of("admin_district_code").alias("REGION"),
        R.tenure_label(R.tenure_years("issue_date", "current_expiry_date_calc")).alias("TENURE_LENGTH_YRS"))
    small = inputs.small("consultation_areas", "landscape_units", "harvest_areas")
    zones = (z.aoi.where(F.col("organization").isNotNull()).select(
                 F.lit("aoi").alias("z_layer"), F.col("zone_id").alias("z_id"),
                 F.col("organization").alias("z_name"), F.col("geom").alias("zgeom"))
             .unionByName(z.units.select(F.lit("lu").alias("z_layer"), F.col("zone_id").alias("z_id"),
                                         F.col("unit_name").alias("z_name"), F.col("geom").alias("zgeom")))
             .unionByName(z.iha().select(F.lit("iha").alias("z_layer"), F.col("zone_id").alias("z_id"),
                                         F.lit(None).cast("string").alias("z_name"), F.col("geom").alias("zgeom"))))
    zones = zones.withColumn("z_key", F.concat_ws(":", "z_layer", "z_id"))  # ids are unique within a layer only
    tags = cut_lineage(SP.spatial_pairs(feats.select("feature_id", "geom"), zones, right_geom="zgeom",
                                        right_key="z_key", right_small=small).select("feature_id", "z_layer", "z_id", "z_name"))
    # qualifying unit names per organization: names of units meeting one of its areas
    aoi = SP.zone_frame(z.aoi.where(F.col("organization").isNotNull()), ["organization"], "a")
    unit_org = cut_lineage(SP.spatial_pairs(z.units.select("zone_id", "unit_name", "geom"), aoi, right_geom="ageom",
                                            right_key="a_id", right_small=inputs.small("consultation_areas"))
                           .where(F.col("unit_name").isNotNull())
                           .select("unit_name", F.col("a_organization").alias("org")).distinct())
    in_aoi = tags.where(F.col("z_layer") == "aoi").select("feature_id", F.col("z_name").alias("org")).distinct()
    lu = tags.where(F.col("z_layer") == "lu").select("feature_id", F.col("z_name").alias("unit_name"))
    lu_org = lu.join(unit_org, "unit_name").join(in_aoi, ["feature_id", "org"])
    qual = lu_org.select("feature_id", "org").distinct()
    rows = cut_lineage(feats.join(qual, "feature_id"))
    key = ["org", "map_label"]
    named = rows.where(F.col("map_label").isNotNull())
    lu_list = (lu_org.join(named.select("feature_id", *key).distinct(), ["feature_id", "org"])
               .groupBy(*key).agg(distinct_sorted_join(F.col("unit_name"), R.LU_SEP).alias("LANDSCAPE_UNIT")))
    iha = tags.where(F.col("z_layer") == "iha").select("feature_id", F.col("z_id").alias("iha_id"))
    iha_list = (named.select("feature_id", *key).join(iha, "feature_id", "left")
                .groupBy(*key).agg(ids_with_placeholder("iha_id", R.IHA_SEP).alias("IHA_ID")))
    first = rows.withColumn("_k", F.struct(*key)).transform(
        lambda d: first_per_key(d, "_k", "feature_id", ["feature_id", "geom", "REGION", "NEW_AMEND", "TENURE_LENGTH_YRS"]))
    first = first.select(F.col("_k.org").alias("org"), F.col("_k.map_label").alias("map_label"), "feature_id", "geom",
                         "REGION", "NEW_AMEND", "TENURE_LENGTH_YRS")
    first = cut_lineage(first.withColumn("AREA_HA", F.round(G.area_m2("geom") / 10000.0, 2)))
    firsts = first.where(F.col("map_label").isNotNull()).select("feature_id", "geom").dropDuplicates(["feature_id"])
    fn_pairs = nation_pairs(firsts, z.nations, inputs.small("nation_areas"), measured=False)
    fn = (first.where(F.col("map_label").isNotNull()).select("feature_id", *key).join(fn_pairs, "feature_id")
          .groupBy(*key).agg(distinct_sorted_join(F.col("fn_area"), R.FN_SEP).alias("FN")))
    out = (first.drop("geom", "feature_id")
           .join(lu_list, key, "left").join(iha_list, key, "left").join(fn, key, "left"))
    return out.select(F.col("org").alias("ORGANIZATION"), F.col("map_label").alias("MAP_LABEL"), "REGION",
                      "LANDSCAPE_UNIT", "NEW_AMEND", "TENURE_LENGTH_YRS", "AREA_HA", "IHA_ID", "FN")


def fn_area_summary_all_layers(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Per nation and report: labels of the year overlapping the nation and the clipped area
    (polygon reports, hectares) or clipped length (line reports, kilometres) of each label's
    reported geometry inside it."""
    ctx = ReportInputs(spark, base).context(organization)
    reps = _reports(spark, base, year, organization, RP.DATASETS, keep_geom=True)
    rows = []
    for d, rep in reps.items():
        g = rep.where(F.col("MAP_LABEL").isNotNull()).select("MAP_LABEL", "geom")
        pieces = nation_overlaps(g, ctx, key="MAP_LABEL")
        polygonal = d in ("forest_auth", "spec_use", "recr_poly")
        rows.append(pieces.select(
            F.col("fn_area").alias("FN_AREA"), F.lit(d).alias("DATASET"), "MAP_LABEL",
            (F.col("shared") / 10000.0 if polygonal else F.lit(None).cast("double")).alias("CLIPPED_HA"),
            (F.col("shared") / 1000.0 if not polygonal else F.lit(None).cast("double")).alias("CLIPPED_KM")))
    return reduce(DataFrame.unionByName, rows).groupBy("FN_AREA", "DATASET").agg(
        F.count_distinct("MAP_LABEL").alias("LABELS"), F.sum("CLIPPED_HA").alias("CLIPPED_HA"),
        F.sum("CLIPPED_KM").alias("CLIPPED_KM"))


def iha_group_exposure(spark: SparkSession, base: str, year: int = Y, organization: str = O) -> DataFrame:
    """Per contiguous group of important harvest areas (areas linked by meeting): the year's
    harvest labels touching any area of the group, their total area counted once per label,
    and how many of the group's areas they touch."""
    from .spatial_jobs import iha_overlap_groups

    groups = iha_overlap_groups(spark, base).select("IHA_ID", "GROUP_ID", "GROUP_SIZE")
    rep = _reports(spark, base, year, organization, ("forest_auth",))["forest_auth"]
    hits = rep.where(F.col("MAP_LABEL").isNotNull()).select(
        "MAP_LABEL", "AREA_HA", F.explode(F.split(F.col("IHA_ID"), R.IHA_SEP, -1)).alias("id")).where(
        F.col("id") != "0").select("MAP_LABEL", "AREA_HA", F.col("id").cast("long").alias("IHA_ID"))
    j = hits.join(groups, "IHA_ID")
    per_label = j.select("GROUP_ID", "MAP_LABEL", "AREA_HA").distinct().groupBy("GROUP_ID").agg(
        F.count(F.lit(1)).alias("LABELS"), F.sum("AREA_HA").alias("AREA_HA_TOTAL"))
    touched = j.groupBy("GROUP_ID", "GROUP_SIZE").agg(F.count_distinct("IHA_ID").alias("IHAS_TOUCHED"))
    return touched.join(per_label, "GROUP_ID").select("GROUP_ID", "GROUP_SIZE", "IHAS_TOUCHED", "LABELS", "AREA_HA_TOTAL")
