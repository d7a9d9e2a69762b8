"""Spatial joins, overlays and distance searches between authorizations and zone layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import kernels
from ..functions import rules as R
from ..operators import spatial as SP
from ..operators import tiles
from ..operators.graph import connected_components
from ..operators.nearest import nearest_shapes
from ..operators.rollup import distinct_sorted_join
from ..session import cut_lineage
from ..sources.tables import SPATIAL_AUTH_TABLES, read_spatial, usable
from .context import ReportInputs

EPS = kernels.AREA_EPS


def _harvest(spark, base, active_only=False) -> DataFrame:
    h = usable(read_spatial(spark, base, "harvest_auth"))
    if active_only:
        h = h.where(F.col("life_cycle_status_code") == R.ACTIVE)
    return h


def aoi_landscape_units(spark: SparkSession, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Names of landscape units meeting the organization's consultation areas, the lookup
    every report restricts units by."""
    return ReportInputs(spark, base).context(organization).unit_names.withColumnRenamed(
        "unit_name", "LANDSCAPE_UNIT_NAME")


def harvest_aoi_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Harvest polygons x consultation areas of every organization that meet; TOUCH_ONLY
    when they share no interior point."""
    inputs = ReportInputs(spark, base)
    h = _harvest(spark, base).select("feature_id", "geom")
    pairs = SP.meets_zone(h, inputs.zones.aoi, ["organization"], prefix="a", mode="overlaps",
                          small=inputs.small("consultation_areas"))
    return pairs.select(F.col("feature_id").alias("FEATURE_ID"), F.col("a_id").alias("AOI_ID"),
                        F.col("a_organization").alias("ORGANIZATION"),
                        (F.col("_measure") == 0.0).alias("TOUCH_ONLY")).distinct()


def road_aoi_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Road lines x consultation areas that meet, with the length of line inside the
    (closed) area."""
    inputs = ReportInputs(spark, base)
    lines = usable(read_spatial(spark, base, "road_lines")).select("feature_id", "geom")
    pairs = SP.meets_zone(lines, inputs.zones.aoi, ["organization"], prefix="a", mode="measure",
                          small=inputs.small("consultation_areas"))
    return pairs.select(F.col("feature_id").alias("FEATURE_ID"), F.col("a_id").alias("AOI_ID"),
                        F.col("a_organization").alias("ORGANIZATION"),
                        F.col("_measure").alias("INSIDE_LENGTH_M"))


def feature_iha_matches(spark: SparkSession, base: str) -> DataFrame:
    """Left spatial join of active harvest features to active important harvest areas; a
    feature meeting none (or with unusable geometry) keeps one row with a null IHA_ID."""
    inputs = ReportInputs(spark, base)
    feats = read_spatial(spark, base, "harvest_auth").where(F.col("life_cycle_status_code") == R.ACTIVE)
    ids = feats.select("feature_id").distinct()
    pairs = SP.meets_zone(usable(feats).select("feature_id", "geom"), inputs.zones.iha(), [], prefix="h",
                          small=inputs.small("harvest_areas")).select("feature_id", "h_id").distinct()
    return ids.join(pairs, "feature_id", "left").select(F.col("feature_id").alias("FEATURE_ID"),
                                                        F.col("h_id").alias("IHA_ID"))


def _nation_pairs(spark, base) -> DataFrame:
    inputs = ReportInputs(spark, base)
    h = _harvest(spark, base).select("feature_id", "map_label", "geom",
                                     (G.area_m2("geom") / 10000.0).alias("feature_ha"))
    pairs = SP.meets_zone(h, inputs.zones.nations, ["fn_area"], prefix="n", mode="measure",
                          small=inputs.small("nation_areas"))
    return pairs.where(F.col("_measure") > EPS).dropDuplicates(["feature_id", "n_id"])


def fn_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Nation areas each harvest feature truly overlaps (shared area, not mere touching)."""
    return _nation_pairs(spark, base).select(F.col("feature_id").alias("FEATURE_ID"),
                                             F.col("n_id").alias("NATION_ID"), F.col("n_fn_area").alias("FN_AREA"))


def fn_overlap_measures(spark: SparkSession, base: str) -> DataFrame:
    """Area of each harvest feature lying in each nation area it overlaps (hectares,
    unrounded), beside the feature's whole area."""
    return _nation_pairs(spark, base).select(
        F.col("feature_id").alias("FEATURE_ID"), F.col("n_id").alias("NATION_ID"),
        # a clipped piece never exceeds its feature; the clamp only absorbs rounding
        F.least(F.col("_measure") / 10000.0, F.col("feature_ha")).alias("SHARED_HA"),
        F.col("feature_ha").alias("FEATURE_HA"))


def fn_overlap_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each harvest-to-nation overlap with the full, sorted nation list of its label."""
    p = cut_lineage(_nation_pairs(spark, base).select("feature_id", "map_label", F.col("n_fn_area").alias("fn_area")))
    lists = p.where(F.col("map_label").isNotNull()).groupBy("map_label").agg(
        distinct_sorted_join(F.col("fn_area"), R.FN_SEP).alias("FN_LIST"))
    return p.join(lists, "map_label", "left").select(
        F.col("feature_id").alias("FEATURE_ID"), F.col("map_label").alias("MAP_LABEL"),
        F.col("fn_area").alias("FN_AREA"), "FN_LIST")


def lu_area_in_aoi(spark: SparkSession, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Area of each landscape unit inside the union of the organization's consultation
    areas (overlaps counted once)."""
    inputs = ReportInputs(spark, base)
    units = inputs.zones.units.select(F.col("zone_id").alias("unit_id"), "unit_name", "geom")
    cov = tiles.covered_land(units.select(F.col("unit_id").alias("key"), "geom"),
                             inputs.zones.aoi_of(organization).select(F.col("zone_id").alias("key"), "geom")).withColumnRenamed("key", "unit_id")
    out = units.join(cov, "unit_id").select(
        F.col("unit_id").alias("UNIT_ID"), F.col("unit_name").alias("LANDSCAPE_UNIT_NAME"),
        (G.area_m2("geom") / 10000.0).alias("UNIT_HA"), (F.col("covered") / 10000.0).alias("IN_AOI_HA"))
    return out.where(F.col("IN_AOI_HA") > EPS / 10000.0)


def iha_landscape_unit_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Shared area of each active important harvest area with each landscape unit."""
    inputs = ReportInputs(spark, base)
    iha = inputs.zones.iha().select(F.col("zone_id").alias("iha_id"), "geom")
    pairs = SP.meets_zone(iha, inputs.zones.units, [], prefix="u", mode="measure",
                          small=inputs.small("landscape_units"))
    return pairs.where(F.col("_measure") > EPS).select(
        F.col("iha_id").alias("IHA_ID"), F.col("u_id").alias("UNIT_ID"), (F.col("_measure") / 10000.0).alias("SHARED_HA"))


def _in_aoi(inputs: ReportInputs, feats: DataFrame, organization: str) -> DataFrame:
    pairs = SP.meets_zone(feats.select("feature_id", "geom"), inputs.zones.aoi_of(organization), [], prefix="a",
                          small=inputs.small("consultation_areas"))
    return feats.join(pairs.select("feature_id").distinct(), "feature_id", "left_semi")


def harvest_iha_area_share(spark: SparkSession, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Share of each active harvest feature in the consultation area lying inside the union
    of active important harvest areas."""
    inputs = ReportInputs(spark, base)
    feats = _harvest(spark, base, active_only=True).select("feature_id", "geom").dropDuplicates(["feature_id"])
    feats = _in_aoi(inputs, feats, organization).withColumn("area", G.area_m2("geom")).where(F.col("area") > 0)
    feats = cut_lineage(feats)
    cov = tiles.covered_land(feats.select(F.col("feature_id").alias("key"), "geom"),
                             inputs.zones.iha().select(F.col("zone_id").alias("key"), "geom")).withColumnRenamed("key", "feature_id")
    out = feats.join(cov, "feature_id", "left").select(
        "feature_id", "area", F.coalesce(F.col("covered"), F.lit(0.0)).alias("cov"))
    share = F.least(F.lit(1.0), F.col("cov") / F.col("area"))
    return out.select(F.col("feature_id").alias("FEATURE_ID"), (F.col("cov") / 10000.0).alias("IN_IHA_HA"),
                      share.alias("SHARE"))


def aoi_feature_counts_by_org(spark: SparkSession, base: str) -> DataFrame:
    """Per organization and authorization table: features meeting its consultation areas,
    how many are active, and their distinct labels (no date filter)."""
    inputs = ReportInputs(spark, base)
    is_active = F.coalesce(F.col("life_cycle_status_code") == R.ACTIVE, F.lit(False))
    out = []
    for name in SPATIAL_AUTH_TABLES:
        df = usable(read_spatial(spark, base, name))
        if name == "road_lines":  # a line is active if a section with its label is
            sections = inputs.table("road_sections").where(is_active).select(F.col("map_label").alias("label"), F.lit(True).alias("active")).distinct()
            df = df.withColumn("label", R.road_label("forest_file_id", "road_section_id")).join(sections, "label", "left")
        else:
            df = df.withColumns({"label": F.col("map_label"), "active": is_active})
        df = df.select("feature_id", "label", "active", "geom")
        pairs = SP.meets_zone(df, inputs.zones.aoi, ["organization"], prefix="a",
                              small=inputs.small("consultation_areas"))
        out.append(pairs.where(F.col("a_organization").isNotNull()).groupBy(
            F.col("a_organization").alias("ORGANIZATION"), F.lit(name).alias("TABLE_NAME")).agg(
            F.count_distinct("feature_id").alias("FEATURES"),
            F.count_distinct(F.when(F.col("active"), F.col("feature_id"))).alias("ACTIVE_FEATURES"),
            F.count_distinct("label").alias("LABELS")))
    return reduce(DataFrame.unionByName, out)


def expiring_harvest_auth(spark: SparkSession, base: str, year: int = 2024,
                          organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Active harvest features in the consultation area whose tenure expires during the next
    reporting year."""
    inputs = ReportInputs(spark, base)
    feats = _harvest(spark, base, active_only=True).where(R.in_reporting_year("current_expiry_date_calc", year + 1))
    feats = _in_aoi(inputs, feats.select("feature_id", "map_label", "issue_date", "current_expiry_date_calc", "geom"),
                    organization)
    return feats.dropDuplicates(["feature_id"]).select(
        F.col("feature_id").alias("FEATURE_ID"), F.col("map_label").alias("MAP_LABEL"),
        F.col("current_expiry_date_calc").alias("EXPIRY_DATE"),
        R.tenure_years("issue_date", "current_expiry_date_calc").alias("TENURE_YEARS"))


def features_near_iha(spark: SparkSession, base: str, within: float = 500.0) -> DataFrame:
    """Distance join: active harvest features and active important harvest areas within
    ``within`` metres (0 when they meet)."""
    inputs = ReportInputs(spark, base)
    feats = _harvest(spark, base, active_only=True).select("feature_id", "geom")
    z = SP.zone_frame(inputs.zones.iha(), [], "h")
    pairs = SP.spatial_pairs(feats, z, right_geom="hgeom", right_key="h_id", mode="distance", within=within,
                             right_small=inputs.small("harvest_areas"), cell=max(SP.DEFAULT_CELL, within))
    return pairs.select(F.col("feature_id").alias("FEATURE_ID"), F.col("h_id").alias("IHA_ID"),
                        F.col("_measure").alias("DISTANCE_M")).dropDuplicates(["FEATURE_ID", "IHA_ID"])


def nearest_active_iha(spark: SparkSession, base: str) -> DataFrame:
    """Nearest active important harvest area (ties to the lowest id) for each active harvest
    feature meeting none."""
    feats = cut_lineage(_harvest(spark, base, active_only=True).select("feature_id", "geom").dropDuplicates(["feature_id"]))
    inputs = ReportInputs(spark, base)
    iha = inputs.zones.iha().select(F.col("zone_id").alias("h_id"), F.col("geom").alias("hgeom"))
    found = nearest_shapes(feats, iha, "feature_id", "h_id", "geom", "hgeom", right_small=inputs.small("harvest_areas"))
    return found.where(F.col("distance") > 0).select(F.col("feature_id").alias("FEATURE_ID"), F.col("h_id").alias("NEAREST_IHA_ID"),
                                                     F.col("distance").alias("DISTANCE_M"))


def iha_overlap_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of active important harvest areas connected by meeting (touching counts),
    transitively; each group is named by its smallest id."""
    inputs = ReportInputs(spark, base)
    iha = inputs.zones.iha().select(F.col("zone_id").alias("node"), "geom")
    z = SP.zone_frame(inputs.zones.iha(), [], "o")
    edges = SP.spatial_pairs(iha, z, right_geom="ogeom", right_key="o_id",
                             right_small=inputs.small("harvest_areas")).select(
        F.col("node").alias("src"), F.col("o_id").alias("dst"))
    comp = connected_components(iha.select("node"), edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return comp.join(size, "component").select(F.col("node").alias("IHA_ID"), F.col("component").alias("GROUP_ID"),
                                               "GROUP_SIZE")


def road_network_components(spark: SparkSession, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Connected road networks (lines that meet are linked), each tagged by whether any of its
    lines meets the organization's consultation area."""
    inputs = ReportInputs(spark, base)
    lines = cut_lineage(usable(read_spatial(spark, base, "road_lines")).select(
        F.col("feature_id").alias("node"), "geom").dropDuplicates(["node"]))
    edges = cut_lineage(tiles.growing_links(lines.withColumnRenamed("node", "key")))
    comp = connected_components(lines.select("node"), edges)
    in_aoi = SP.meets_zone(lines.withColumnRenamed("node", "feature_id"), inputs.zones.aoi_of(organization), [],
                           prefix="a", small=inputs.small("consultation_areas")).select(
        F.col("feature_id").alias("node")).distinct().withColumn("hit", F.lit(1))
    tagged = comp.join(in_aoi, "node", "left")
    agg = tagged.groupBy("component").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"),
                                          F.max(F.coalesce(F.col("hit"), F.lit(0))).alias("_reach"))
    return comp.join(agg, "component").select(
        F.col("node").alias("FEATURE_ID"), F.col("component").alias("COMPONENT_ID"), "COMPONENT_SIZE",
        (F.col("_reach") == 1).alias("REACHES_AOI"))
