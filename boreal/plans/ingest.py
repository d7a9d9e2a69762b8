"""Ingest jobs: read each table against its declared schema, decode and check geometry, count
repeats and missing labels, and write validated copies plus a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules as R
from ..session import cut_lineage
from ..sources import sinks
from ..sources.tables import AUTHORIZATION_TABLES, GEOMETRY, ZONE_LAYERS, SridMismatch, read_spatial, read_table

ZONE_SUMMARY = T.StructType([
    T.StructField("LAYER", T.StringType()), T.StructField("INPUT_ROWS", T.LongType()),
    T.StructField("VALID_ROWS", T.LongType()), T.StructField("QUARANTINED_ROWS", T.LongType())])
TABLE_SUMMARY = T.StructType([
    T.StructField("TABLE_NAME", T.StringType()), T.StructField("INPUT_ROWS", T.LongType()),
    T.StructField("QUARANTINED_ROWS", T.LongType()), T.StructField("REPEATED_ROWS", T.LongType()),
    T.StructField("NULL_LABELS", T.LongType())])


def _split_and_write(df: DataFrame, root: str, kind: str, name: str) -> tuple[int, int]:
    """Write usable rows (with decoded geometry) and quarantined rows (with their reason)."""
    df = cut_lineage(df)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.col("geom_fault")).alias("bad")).first()
    df.where(F.col("geom_fault").isNull()).drop("geom_fault").write.mode("overwrite").parquet(f"{root}/{kind}/{name}")
    df.where(F.col("geom_fault").isNotNull()).withColumnRenamed("geom_fault", "reason").drop("geom") \
        .write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    return int(row["n"]), int(row["bad"])


def ingest_zone_layers(spark: SparkSession, base: str, root: str | None = None, srids: dict | None = None,
                       expected_srid: int = 3005) -> DataFrame:
    """Check, decode and keep the four boundary layers; a layer declared (or carrying EWKT)
    in another coordinate system fails the job."""
    root = sinks.output_root(spark, root) + "/ingest"
    srids = srids or {}
    for name, s in srids.items():
        if s != expected_srid:
            raise SridMismatch(f"{name} is declared in EPSG:{s}, expected EPSG:{expected_srid}")
    out = []
    for name in ZONE_LAYERS:
        df = read_spatial(spark, base, name, srids.get(name, expected_srid))
        other = df.where(F.col("geom.coords").isNotNull() & (F.col("geom.srid") != expected_srid)).limit(1).count()
        if other:
            raise SridMismatch(f"{name} holds geometry outside EPSG:{expected_srid}")
        n, bad = _split_and_write(df, root, "zones", name)
        out.append((name, n, n - bad, bad))
    return spark.createDataFrame(out, ZONE_SUMMARY)


def ingest_authorization_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate the eight authorization and history tables: rows, quarantined geometry,
    repeated rows (identical in every column to an earlier row) and missing labels."""
    root = sinks.output_root(spark, root) + "/ingest"
    out = []
    for name in AUTHORIZATION_TABLES:
        raw = read_table(spark, base, name)
        if name in ("harvest_amend", "special_use_permits"):
            label = F.col("forest_file_id")
        elif name == "road_lines":
            label = R.road_label("forest_file_id", "road_section_id")
        else:
            label = F.col("map_label")
        # one shuffle: identical rows collapse into one group whose size counts the repeats
        stats = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c")).agg(
            F.sum("c").alias("n"), F.sum(F.col("c") - 1).alias("rep"),
            F.sum(F.when(label.isNull(), F.col("c")).otherwise(0)).alias("nul")).first()
        n, rep, nul = int(stats["n"] or 0), int(stats["rep"] or 0), int(stats["nul"] or 0)
        if name in GEOMETRY:
            _, bad = _split_and_write(read_spatial(spark, base, name), root, "validated", name)
        else:
            raw.write.mode("overwrite").parquet(f"{root}/validated/{name}")
            bad = 0
        out.append((name, n, bad, rep, nul))
    return spark.createDataFrame(out, TABLE_SUMMARY)
