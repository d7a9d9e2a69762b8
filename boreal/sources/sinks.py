"""Report sinks: partitioned report tables and GeoJSON feature files.

Report tables are written as Parquet under ``<root>/reports/<organization>/year=<Y>/dataset=<D>/``
with dynamic partition overwrite, so a rerun replaces exactly its own year and dataset and leaves
every other partition untouched; Spark's commit protocol makes each write all-or-nothing.
GeoJSON is written as one Feature per line (RFC 8142 text sequences without the record
separator) under ``<root>/geojson/<organization>/year=<Y>/dataset=<D>/``, one part file per task,
so no single task has to hold a whole report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, cut_lineage, path_exists

OUTPUT_CONF = "spark.boreal.output.dir"


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Where published tables go: the given root, else the session's ``spark.boreal.output.dir``,
    else a ``published`` folder inside the shared checkpoint folder."""
    if root:
        return root.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/published"


def folder_name(text: str, *more: str) -> str:
    """A folder name readable as ``text`` and told apart by the exact text of all arguments."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in text)
    return f"{safe}-{hashlib.sha256('|'.join((text, *more)).encode()).hexdigest()[:12]}"


def report_path(root: str, organization: str, kind: str = "reports") -> str:
    """An organization's table of reports, partitioned by year and dataset."""
    return f"{root}/{kind}/{folder_name(organization)}"


def partition_path(root: str, organization: str, year: int, dataset: str, kind: str = "reports") -> str:
    return f"{report_path(root, organization, kind)}/year={year}/dataset={dataset}"


def write_report(df: DataFrame, root: str, organization: str, year: int, dataset: str) -> None:
    """Write one report as the (year, dataset) partition, replacing an earlier run's."""
    (df.withColumns({"year": F.lit(year).cast("int"), "dataset": F.lit(dataset)})
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("year", "dataset").parquet(report_path(root, organization)))


def write_nothing(spark: SparkSession, root: str, organization: str, year: int, dataset: str,
                  kind: str = "reports") -> None:
    """Replace an earlier run's partition by one without files, for a report that is now empty."""
    path = partition_path(root, organization, year, dataset, kind)
    if path_exists(spark, path):
        (spark.createDataFrame([], "value string, part int").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("part").parquet(path))


def publish_report(report: DataFrame, root: str, organization: str, year: int, dataset: str) -> tuple[DataFrame, int, int]:
    """Compute a report once, write its table, and return it with its row and label counts. An
    empty report writes nothing and takes the place of an earlier run's table."""
    report = cut_lineage(report)
    n = report.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("MAP_LABEL").alias("labels")).first()
    if n["rows"]:
        write_report(report, root, organization, year, dataset)
    else:
        write_nothing(report.sparkSession, root, organization, year, dataset)
    return report, int(n["rows"]), int(n["labels"])


def geometry_json(geom) -> Column:
    """GeoJSON geometry object text for the geometry struct."""
    g = F.col(geom) if isinstance(geom, str) else geom
    c = g["coords"]
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(g["kind"] == "POLYGON", F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(c[0]), F.lit("}")))
        .when(g["kind"] == "MULTIPOLYGON", F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(c), F.lit("}")))
        .when(g["kind"] == "LINESTRING", F.concat(F.lit('{"type":"LineString","coordinates":'), F.to_json(c[0][0]), F.lit("}")))
        .when(g["kind"] == "MULTILINESTRING", F.concat(
            F.lit('{"type":"MultiLineString","coordinates":'), F.to_json(F.transform(c, lambda p: p[0])), F.lit("}")))
        .otherwise(F.lit("null"))
    )


def feature_json(df: DataFrame, geom: str, props: list[str]) -> Column:
    """One GeoJSON Feature per row; null properties are written as null."""
    properties = F.to_json(F.struct(*[F.col(p) for p in props]), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","properties":'), properties,
                    F.lit(',"geometry":'), geometry_json(geom), F.lit("}"))


def write_geojson(df: DataFrame, root: str, organization: str, year: int, dataset: str, geom: str,
                  props: list[str]) -> str:
    """Write the features of one report, replacing the year's earlier files for the dataset."""
    path = partition_path(root, organization, year, dataset, "geojson")
    df.select(feature_json(df, geom, props).alias("value")).write.mode("overwrite").text(path)
    return path
