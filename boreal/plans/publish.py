"""Publishing jobs: write the yearly reports, their GeoJSON, and multi-year backfills.

Each report is materialized once (written to the shared checkpoint folder), counted with one
aggregate, and written only when it has rows. Writes replace exactly their own organization,
year and dataset, so reruns never duplicate rows and everything else stays untouched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..functions import rules as R
from ..session import cut_lineage, path_exists
from ..sources import sinks
from . import reports as RP
from .context import ReportInputs, ZoneContext

SUMMARY_SCHEMA = T.StructType([
    T.StructField("YEAR", T.IntegerType()), T.StructField("DATASET", T.StringType()),
    T.StructField("ROW_COUNT", T.LongType()), T.StructField("LABEL_COUNT", T.LongType())])


def report_and_features(inputs: ReportInputs, year: int, organization: str, ctx: ZoneContext,
                        dataset: str) -> tuple[DataFrame, DataFrame]:
    """A report, and one row per non-null label of it with the label's geometry ``geom``."""
    if dataset == "forest_road":
        rows = cut_lineage(RP.road_rows(inputs, year, ctx))
        return RP.conform(rows, dataset), RP.one_road_row_per_label(inputs, rows, keep_geom=True)
    report = cut_lineage(RP.REPORTS[dataset](inputs, year, organization, ctx=ctx, keep_geom=True))
    return report.drop("geom"), report.where(F.col("MAP_LABEL").isNotNull())


def write_features(features: DataFrame, root: str, organization: str, year: int, dataset: str) -> DataFrame:
    """Write a report's features as GeoJSON in Web Mercator and return them so projected. With
    no features, an earlier run's file is replaced by none."""
    gj = cut_lineage(_geojson_frame(features))
    if gj.limit(1).count():
        sinks.write_geojson(gj, root, organization, year, dataset, "geom", [c for c in gj.columns if c != "geom"])
    else:
        sinks.write_nothing(gj.sparkSession, root, organization, year, dataset, "geojson")
    return gj


def _bounds() -> list[Column]:
    return [F.col(f"geom.{c.lower()}").alias(c) for c in ("XMIN", "YMIN", "XMAX", "YMAX")] + [
        G.n_vertices("geom").cast("int").alias("N_VERTICES")]


def _geojson_frame(report: DataFrame) -> DataFrame:
    props = [c for c in report.columns if c != "geom"]
    dates = [c for c in props if "DATE" in c.upper() or "TIMESTAMP" in c.upper()]
    return G.reproject_frame(R.stringify_dates(report, dates), "geom", 3857, "geom")


def annual_report_run(spark: SparkSession, base: str, year: int = RP.DEFAULT_YEAR,
                      organization: str = R.DEFAULT_ORGANIZATION, root: str | None = None,
                      zone_srids: dict | None = None) -> DataFrame:
    """Build all five yearly reports for one organization and year with the zone layers
    decoded once, write each non-empty one (table and GeoJSON), and return what was written.
    ``zone_srids`` declares the layers' coordinate systems; any other than EPSG:3005 fails
    the run before anything is written."""
    root = sinks.output_root(spark, root)
    inputs = ReportInputs(spark, base, zone_srids)
    ctx = inputs.context(organization)

    def one(dataset):
        report, features = report_and_features(inputs, year, organization, ctx, dataset)
        _, rows, labels = sinks.publish_report(report, root, organization, year, dataset)
        write_features(features, root, organization, year, dataset)
        return (year, dataset, rows, labels) if rows else None

    # the five reports are independent: submit their jobs from parallel driver threads so the
    # cluster runs them side by side (each write still commits on its own)
    with ThreadPoolExecutor(max_workers=len(RP.DATASETS)) as pool:
        results = list(pool.map(one, RP.DATASETS))
    return spark.createDataFrame([r for r in results if r is not None], SUMMARY_SCHEMA)


def report_geojson_export(spark: SparkSession, base: str, year: int = RP.DEFAULT_YEAR,
                          organization: str = R.DEFAULT_ORGANIZATION, root: str | None = None) -> DataFrame:
    """The harvest report as features: one geometry per label (its lowest-feature_id
    qualifying row) in Web Mercator, report attributes, dates as text. Writes the year's
    GeoJSON (replacing an earlier run's) and returns one row per exported label."""
    root = sinks.output_root(spark, root)
    inputs = ReportInputs(spark, base)
    _, feats = report_and_features(inputs, year, organization, inputs.context(organization), "forest_auth")
    return write_features(feats, root, organization, year, "forest_auth").select(
        "MAP_LABEL", "NEW_AMEND", "ISSUE_DATE", "AREA_HA", "FN", "IHA_ID", *_bounds())


def annual_feature_export(spark: SparkSession, base: str, year: int = RP.DEFAULT_YEAR,
                          organization: str = R.DEFAULT_ORGANIZATION, root: str | None = None) -> DataFrame:
    """All five yearly reports as map features in Web Mercator, one per report and label, roads
    included. Writes each report's GeoJSON and returns one row per feature with its bounds."""
    root = sinks.output_root(spark, root)
    inputs = ReportInputs(spark, base)
    ctx = inputs.context(organization)

    def one(dataset):
        _, feats = report_and_features(inputs, year, organization, ctx, dataset)
        return write_features(feats, root, organization, year, dataset).select(
            F.lit(dataset).alias("DATASET"), "MAP_LABEL", "REGION", "LANDSCAPE_UNIT", "NEW_AMEND", "IS_IHA",
            "IHA_ID", "FN", *_bounds())

    with ThreadPoolExecutor(max_workers=len(RP.DATASETS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, RP.DATASETS))


BACKFILL_COLUMNS = ["MAP_LABEL", "REGION", "LANDSCAPE_UNIT", "NEW_AMEND", "ISSUE_DATE", "TENURE_LENGTH_YRS",
                    "AREA_HA", "IHA_ID", "FN"]


def multi_year_backfill(spark: SparkSession, base: str, first_year: int = 2021, last_year: int = 2024,
                        organization: str = R.DEFAULT_ORGANIZATION, root: str | None = None) -> DataFrame:
    """Harvest reports for every year in [first_year, last_year], resumable.

    Each year's report is committed as its own partition (one all-or-nothing write), then a
    marker records the year as finished; a restarted run skips marked years, so no year is
    redone or duplicated. Years with no rows get a marker but no partition. The result is
    read back from the written table.
    """
    root = sinks.output_root(spark, root)
    name = sinks.folder_name(organization, base)
    table = f"{root}/backfill/harvest/{name}"
    inputs = ReportInputs(spark, base)
    ctx = None
    for year in range(first_year, last_year + 1):
        marker = f"{root}/backfill/_done/{name}/year={year}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        ctx = ctx or inputs.context(organization)
        rep = cut_lineage(RP.harvest_report(inputs, year, organization, ctx=ctx).select(*BACKFILL_COLUMNS))
        if rep.limit(1).count():
            (rep.withColumn("YEAR", F.lit(year).cast("int")).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("YEAR").parquet(table))
        spark.createDataFrame([(str(year),)], "value string").write.mode("overwrite").text(marker)
    if not path_exists(spark, table):  # no year had rows, so nothing was written
        types = [T.StringType()] * 4 + [T.TimestampNTZType(), T.StringType(), T.DoubleType(), T.StringType(), T.StringType()]
        return spark.createDataFrame([], T.StructType(
            [T.StructField("YEAR", T.IntegerType())] + [T.StructField(c, t) for c, t in zip(BACKFILL_COLUMNS, types)]))
    return spark.read.parquet(table).where(F.col("YEAR").between(first_year, last_year)).select("YEAR", *BACKFILL_COLUMNS)
