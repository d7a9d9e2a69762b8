"""In which yearly reports each authorization has appeared, over the whole history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..session import cut_lineage
from ..sources.tables import decoded
from .context import ReportInputs, tag_features
from .exclusions import TABLES, any_row
from .store import years_by

YEAR_SEP = "; "


def active_features(inputs: ReportInputs, dataset: str) -> DataFrame:
    """(feature_id, label, years): the labelled features in use, with the reporting years whose report takes
    them by their attributes, wherever they lie."""
    rows, active = inputs.table(TABLES[dataset]).drop("geometry"), F.col("life_cycle_status_code") == R.ACTIVE
    label, own, allowed = F.col("map_label"), F.lit(None).cast("int"), F.lit(True)
    others = None
    if dataset == "forest_road":  # a line is in use if a section of its road is
        label, own = R.road_label("forest_file_id", "road_section_id"), R.reporting_year_of("change_timestamp4")
        allowed = F.col("retirement_date").isNull() & R.passes_editor_rule("update_userid")
        sections = inputs.table("road_sections").where(active)
        rows = rows.join(sections.select(F.col("map_label").alias("section_label")), label == F.col("section_label"), "left_semi")
        others = years_by(sections, F.col("map_label"), "award_date", "other_years")
    else:
        rows = rows.where(active)
    if dataset == "forest_auth":
        rows, own = rows.dropDuplicates(["feature_id"]), R.reporting_year_of("issue_date")  # delivered with repeated rows
        others = years_by(inputs.table("harvest_amend"), R.amendment_label("forest_file_id", "cutting_permit_id"),
                          "amend_status_date", "other_years")
    elif dataset == "spec_use":
        allowed = F.col("retirement_date").isNull()
        permits = inputs.table("special_use_permits").where(R.passes_editor_rule("update_userid"))
        others = years_by(permits, F.col("forest_file_id"), "entry_timestamp", "other_years")
    elif dataset in ("recr_poly", "recr_line"):
        own = R.reporting_year_of("project_established_date")
    rows = rows.select("feature_id", label.alias("label"), own.alias("own"), allowed.alias("allowed")).where("label is not null")
    years = F.array("own")
    if others is not None:
        rows = rows.join(others, F.col("label") == F.col("label_of_other_years"), "left")
        years = F.concat(years, F.coalesce("other_years", F.array().cast("array<int>")))
    return rows.select("feature_id", "label", F.when(F.col("allowed"), F.array_compact(years)).alias("years"))


def reporting_history(spark: SparkSession, base: str, organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """For every label in use in the organization's consultation area, the years whose report has it; one
    without years was never reported to the organization.

    The features of all datasets meet the zones once, and not once for each year."""
    inputs = ReportInputs(spark, base)
    feats = cut_lineage(reduce(DataFrame.unionByName, [
        active_features(inputs, d).withColumn("dataset", F.lit(d)) for d in TABLES]))
    shapes = []
    for dataset, name in TABLES.items():
        rows = inputs.table(name).join(feats.where(F.col("dataset") == dataset).select("feature_id"), "feature_id", "left_semi")
        if dataset == "forest_auth":
            rows = rows.dropDuplicates(["feature_id"])
        shapes.append(decoded(rows, name).select(F.concat_ws(":", F.lit(dataset), "feature_id").alias("key"), "geom"))
    met = tag_features(reduce(DataFrame.unionByName, shapes), inputs.context(organization), key="key").groupBy("key").agg(
        any_row(F.col("layer") == "aoi").alias("in_area"), any_row(F.col("layer") == "lu").alias("in_unit"))
    inside = feats.withColumn("key", F.concat_ws(":", "dataset", "feature_id")).join(met.where("in_area"), "key")
    told = F.when(F.col("in_unit") | (F.col("dataset") == "forest_road"), F.col("years"))
    found = inside.select("dataset", "label", F.explode_outer(told).alias("year")).groupBy("dataset", "label").agg(
        F.array_sort(F.collect_set("year")).alias("years"))
    return found.select(
        F.col("dataset").alias("DATASET"), F.col("label").alias("MAP_LABEL"),
        F.when(F.size("years") > 0, F.array_join(F.col("years").cast("array<string>"), YEAR_SEP)).alias("YEARS"),
        F.size("years").alias("N_YEARS"), F.array_min("years").alias("FIRST_YEAR"), F.array_max("years").alias("LAST_YEAR"))
