"""Why an authorization is in an organization's yearly report or not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..session import cut_lineage
from ..sources.tables import decoded
from .context import ReportInputs, tag_features
from .reports import DEFAULT_YEAR, first_amendment_by_label

TABLES = {"forest_auth": "harvest_auth", "forest_road": "road_lines", "spec_use": "special_use_polys",
          "recr_poly": "recreation_polys", "recr_line": "recreation_lines"}


def any_row(test: Column) -> Column:
    return F.coalesce(F.max(test), F.lit(False))


def attribute_tests(inputs: ReportInputs, dataset: str, year: int) -> DataFrame:
    """(feature_id, label, reason): the first test of its attributes that each feature fails, or null."""
    rows = inputs.table(TABLES[dataset]).drop("geometry")
    active = F.col("life_cycle_status_code") == R.ACTIVE
    label = F.col("map_label")
    if dataset == "forest_auth":
        rows = rows.join(first_amendment_by_label(inputs.table("harvest_amend"), year), F.col("map_label") == F.col("_amend_label"), "left")
        rows = rows.dropDuplicates(["feature_id"])
        tests = {"status": active, "date": F.col("AMEND_DATE").isNotNull() | R.in_reporting_year("issue_date", year)}
    elif dataset == "forest_road":
        label = R.road_label("forest_file_id", "road_section_id")
        sections = inputs.table("road_sections").where(active).groupBy(F.col("map_label").alias("section_label")).agg(
            any_row(R.in_reporting_year("award_date", year)).alias("awarded"))
        rows = rows.join(sections, label == F.col("section_label"), "left")
        tests = {"status": F.col("section_label").isNotNull(), "retired": F.col("retirement_date").isNull(),
                 "editor": R.passes_editor_rule("update_userid"),
                 "date": F.col("awarded") | R.in_reporting_year("change_timestamp4", year)}
    elif dataset == "spec_use":
        known = R.passes_editor_rule("update_userid")
        permits = inputs.table("special_use_permits").groupBy("forest_file_id").agg(
            any_row(known).alias("known"), any_row(known & R.in_reporting_year("entry_timestamp", year)).alias("entered"))
        rows = rows.join(permits, F.col("map_label") == F.col("forest_file_id"), "left")
        tests = {"status": active, "retired": F.col("retirement_date").isNull(), "permit": F.col("forest_file_id").isNotNull(),
                 "editor": F.col("known"), "date": F.col("entered")}
    else:
        tests = {"status": active, "date": R.in_reporting_year("project_established_date", year)}
    failed = [F.when(~F.coalesce(test, F.lit(False)), reason) for reason, test in tests.items()]
    return rows.select("feature_id", label.alias("label"), F.coalesce(*failed).alias("reason"))


def report_exclusion_reasons(spark: SparkSession, base: str, year: int = DEFAULT_YEAR,
                             organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """For every authorization feature the first rule that leaves it out of the organization's report, or
    'reported'. Only features that pass all tests of their attributes have their shapes decoded, and all
    datasets are then joined with the zones at once."""
    inputs = ReportInputs(spark, base)
    tested = cut_lineage(reduce(DataFrame.unionByName, [
        attribute_tests(inputs, d, year).withColumn("dataset", F.lit(d)) for d in TABLES]))
    left = tested.where("reason is null")
    shapes = []
    for dataset, name in TABLES.items():
        rows = inputs.table(name).join(left.where(F.col("dataset") == dataset).select("feature_id"), "feature_id", "left_semi")
        if dataset == "forest_auth":  # delivered with repeated rows
            rows = rows.dropDuplicates(["feature_id"])
        shapes.append(decoded(rows, name).select(F.concat_ws(":", F.lit(dataset), "feature_id").alias("key"), "geom"))
    tags = tag_features(reduce(DataFrame.unionByName, shapes), inputs.context(organization), key="key").groupBy("key").agg(
        any_row(F.col("layer") == "aoi").alias("in_area"), any_row(F.col("layer") == "lu").alias("in_unit"))
    found = tested.withColumn("key", F.concat_ws(":", "dataset", "feature_id")).join(tags, "key", "left")
    reason = F.coalesce("reason", F.when(~F.coalesce("in_area", F.lit(False)), "area"),
                        F.when((F.col("dataset") != "forest_road") & ~F.col("in_unit"), "unit"), F.lit("reported"))
    return found.select(F.col("dataset").alias("DATASET"), F.col("feature_id").alias("FEATURE_ID"), F.col("label").alias("MAP_LABEL"),
                        reason.alias("REASON"))
