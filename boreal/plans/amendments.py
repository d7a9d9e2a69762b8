"""Amendment history jobs over ``harvest_amend`` (the largest table, skewed by file).

Every aggregate here uses partial aggregation, so a file carrying a large share of all
amendment rows is reduced on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..session import cut_lineage
from ..sources.tables import read_table

DEFAULT_YEAR = 2024


def _amend(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "harvest_amend")


def amendment_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Amendments per harvest file and reporting year over the whole history.

    Identical repeated rows count once; N_AMENDMENTS counts distinct (permit, date) pairs and
    N_PERMITS distinct permits, a missing permit being one value."""
    a = (_amend(spark, base)
         .withColumn("REPORTING_YEAR", R.reporting_year_of("amend_status_date"))
         .where(F.col("REPORTING_YEAR").isNotNull())
         .select("forest_file_id", "cutting_permit_id", "amend_status_date", "REPORTING_YEAR")
         .distinct())
    return a.groupBy(F.col("forest_file_id").alias("FOREST_FILE_ID"), "REPORTING_YEAR").agg(
        F.count(F.lit(1)).alias("N_AMENDMENTS"),
        F.count_distinct(F.struct("cutting_permit_id")).alias("N_PERMITS"),
        F.max("amend_status_date").alias("LAST_AMEND"))


def first_in_year_amendment(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Earliest amendment inside the reporting year per (file, permit); a missing permit is
    its own group and gives a label with a trailing space."""
    a = _amend(spark, base).where(R.in_reporting_year("amend_status_date", year))
    g = a.groupBy("forest_file_id", "cutting_permit_id").agg(F.min("amend_status_date").alias("AMEND_DATE"))
    return g.select(
        F.col("forest_file_id").alias("FOREST_FILE_ID"), F.col("cutting_permit_id").alias("CUTTING_PERMIT_ID"),
        R.amendment_label("forest_file_id", "cutting_permit_id").alias("MAP_LABEL"), "AMEND_DATE")


def top_amended_files(spark: SparkSession, base: str, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """The k files with the most distinct (permit, date) amendments in the reporting year,
    ties broken by file id; a top-k report, so the limit is the feature."""
    a = (_amend(spark, base).where(R.in_reporting_year("amend_status_date", year))
         .select("forest_file_id", "cutting_permit_id", "amend_status_date").distinct())
    counts = a.groupBy("forest_file_id").agg(F.count(F.lit(1)).alias("N_AMENDMENTS"))
    top = counts.orderBy(F.col("N_AMENDMENTS").desc(), F.col("forest_file_id").asc()).limit(k)
    w = Window.orderBy(F.col("N_AMENDMENTS").desc(), F.col("forest_file_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("RANK"),
                      F.col("forest_file_id").alias("FOREST_FILE_ID"), "N_AMENDMENTS")


def _micros_of_day(t):
    """Microseconds since midnight of a zone-free time, unmoved by clock changes."""
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("seconds"), t)) * 1_000_000


def harvest_amendment_timeline(spark: SparkSession, base: str, slices: int | None = None) -> DataFrame:
    """Each permit's distinct amendment dates in order, with the gap since the previous one in
    fractional days and the permit's total number of dates.

    Computed as a distributed prefix so that a permit holding a large share of all rows is
    never sorted in one task: the distinct dates are range-partitioned on (file, permit, date),
    which splits a hot permit over many slices; rows are numbered within each (slice, permit);
    then a per-slice summary (one row per slice a permit touches, so at most ``slices`` rows
    per permit) gives each slice its offset and the last date of the slice before it."""
    key = ["forest_file_id", "cutting_permit_id"]
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
                      spark.sparkContext.defaultParallelism)
    d = (_amend(spark, base).where(F.col("amend_status_date").isNotNull())
         .select(*key, "amend_status_date").distinct()
         .repartitionByRange(n, *key, "amend_status_date")
         .withColumn("slice", F.spark_partition_id()))
    # fix each row's slice: range bounds come from a sample and must not change on recompute
    d = cut_lineage(d)
    w = Window.partitionBy("slice", *key).orderBy("amend_status_date")
    local = d.select("slice", *key, "amend_status_date", F.row_number().over(w).alias("lseq"),
                     F.lag("amend_status_date").over(w).alias("lprev"))
    per_slice = d.groupBy("slice", *key).agg(F.count(F.lit(1)).alias("cnt"),
                                             F.max("amend_status_date").alias("last"))
    ws = Window.partitionBy(*key).orderBy("slice")
    per_slice = per_slice.select(
        "slice", *key,
        F.coalesce(F.sum("cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last").over(ws).alias("before"),
        F.sum("cnt").over(Window.partitionBy(*key)).alias("total"))
    cond = ((local["slice"] == per_slice["slice"]) & (local["forest_file_id"] == per_slice["forest_file_id"])
            & local["cutting_permit_id"].eqNullSafe(per_slice["cutting_permit_id"]))
    j = local.join(per_slice, cond)
    prev = F.when(F.col("lseq") == 1, F.col("before")).otherwise(F.col("lprev"))
    micros = (F.date_diff(local["amend_status_date"], prev) * F.lit(86_400_000_000)
              + _micros_of_day(local["amend_status_date"]) - _micros_of_day(prev)).cast("double")
    return j.select(
        local["forest_file_id"].alias("FOREST_FILE_ID"), local["cutting_permit_id"].alias("CUTTING_PERMIT_ID"),
        local["amend_status_date"].alias("AMEND_STATUS_DATE"),
        (F.col("lseq") + F.col("offset")).cast("int").alias("SEQ"),
        (micros / 86_400_000_000.0).alias("DAYS_SINCE_PREV"),
        F.col("total").cast("int").alias("N_TOTAL"))


def orphan_amendments(spark: SparkSession, base: str) -> DataFrame:
    """Amendment (file, permit) pairs whose label matches no harvest authorization label, so
    every report ignores them."""
    a = _amend(spark, base)
    labels = read_table(spark, base, "harvest_auth").where(F.col("map_label").isNotNull()) \
        .select(F.col("map_label").alias("_label")).distinct()
    g = a.groupBy("forest_file_id", "cutting_permit_id").agg(
        F.count(F.lit(1)).alias("N_ROWS"), F.min("amend_status_date").alias("FIRST_DATE"),
        F.max("amend_status_date").alias("LAST_DATE"))
    g = g.withColumn("_label", R.amendment_label("forest_file_id", "cutting_permit_id"))
    return g.join(labels, "_label", "left_anti").select(
        F.col("forest_file_id").alias("FOREST_FILE_ID"), F.col("cutting_permit_id").alias("CUTTING_PERMIT_ID"),
        "N_ROWS", "FIRST_DATE", "LAST_DATE")


def approx_distinct_labels(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct amendment labels per reporting year (HyperLogLog++, relative
    standard deviation ``rsd``); repeated rows never change a sketch."""
    a = _amend(spark, base).withColumn("REPORTING_YEAR", R.reporting_year_of("amend_status_date")) \
        .where(F.col("REPORTING_YEAR").isNotNull())
    return a.groupBy("REPORTING_YEAR").agg(
        F.approx_count_distinct(R.amendment_label("forest_file_id", "cutting_permit_id"), rsd).alias("APPROX_LABELS"))


# ---------------------------------------------------------------------------------------
# Checking SQL (DuckDB dialect, tables registered as views under their names). Used by the
# tests to check the Spark plans above; {lo} and {hi} are the reporting-year bounds.
# ---------------------------------------------------------------------------------------

_REPORTING_YEAR_SQL = """CASE WHEN month({c}) >= 9 THEN year({c}) + 1 ELSE year({c}) END"""
_IN_GAP_SQL = """(month({c}) = 8 AND day({c}) = 31 AND {c} <> date_trunc('day', {c}))"""

AMENDMENT_COUNTS_BY_YEAR_SQL = f"""
WITH a AS (
  SELECT DISTINCT forest_file_id, cutting_permit_id, amend_status_date,
         {_REPORTING_YEAR_SQL.format(c='amend_status_date')} AS ry
  FROM harvest_amend
  WHERE amend_status_date IS NOT NULL AND NOT {_IN_GAP_SQL.format(c='amend_status_date')}
)
SELECT forest_file_id AS FOREST_FILE_ID, CAST(ry AS INTEGER) AS REPORTING_YEAR,
       COUNT(*) AS N_AMENDMENTS,
       COUNT(DISTINCT cutting_permit_id) + MAX(CASE WHEN cutting_permit_id IS NULL THEN 1 ELSE 0 END) AS N_PERMITS,
       MAX(amend_status_date) AS LAST_AMEND
FROM a GROUP BY forest_file_id, ry
"""

FIRST_IN_YEAR_AMENDMENT_SQL = """
SELECT forest_file_id AS FOREST_FILE_ID, cutting_permit_id AS CUTTING_PERMIT_ID,
       forest_file_id || ' ' || coalesce(cutting_permit_id, '') AS MAP_LABEL,
       MIN(amend_status_date) AS AMEND_DATE
FROM harvest_amend
WHERE amend_status_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'
GROUP BY forest_file_id, cutting_permit_id
"""

TOP_AMENDED_FILES_SQL = """
WITH a AS (
  SELECT DISTINCT forest_file_id, cutting_permit_id, amend_status_date FROM harvest_amend
  WHERE amend_status_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'
), c AS (SELECT forest_file_id, COUNT(*) AS n FROM a GROUP BY forest_file_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, forest_file_id ASC) AS INTEGER) AS RANK,
       forest_file_id AS FOREST_FILE_ID, n AS N_AMENDMENTS
FROM c ORDER BY n DESC, forest_file_id ASC LIMIT {k}
"""

HARVEST_AMENDMENT_TIMELINE_SQL = """
WITH a AS (
  SELECT DISTINCT forest_file_id, cutting_permit_id, amend_status_date FROM harvest_amend
  WHERE amend_status_date IS NOT NULL
)
SELECT forest_file_id AS FOREST_FILE_ID, cutting_permit_id AS CUTTING_PERMIT_ID,
       amend_status_date AS AMEND_STATUS_DATE,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS SEQ,
       (epoch_us(amend_status_date) - epoch_us(LAG(amend_status_date) OVER w)) / 86400000000.0 AS DAYS_SINCE_PREV,
       CAST(COUNT(*) OVER (PARTITION BY forest_file_id, cutting_permit_id) AS INTEGER) AS N_TOTAL
FROM a
WINDOW w AS (PARTITION BY forest_file_id, cutting_permit_id ORDER BY amend_status_date)
"""

ORPHAN_AMENDMENTS_SQL = """
SELECT forest_file_id AS FOREST_FILE_ID, cutting_permit_id AS CUTTING_PERMIT_ID, COUNT(*) AS N_ROWS,
       MIN(amend_status_date) AS FIRST_DATE, MAX(amend_status_date) AS LAST_DATE
FROM harvest_amend a
WHERE NOT EXISTS (SELECT 1 FROM harvest_auth h
                  WHERE h.map_label = a.forest_file_id || ' ' || coalesce(a.cutting_permit_id, ''))
GROUP BY forest_file_id, cutting_permit_id
"""
