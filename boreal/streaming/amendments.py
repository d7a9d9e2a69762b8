"""Streaming jobs over the amendment history.

Amendment rows may arrive in any order and arbitrarily late (back-dated rows are common), so no
watermark bounds them: each micro-batch leaves its partial aggregate, and the result adds these up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..sources.tables import SCHEMAS
from .progress import BatchParts, run_to_end, stream_table, work_folder


def amendment_stream_daily_counts(spark: SparkSession, base: str, root: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Amendments per calendar day of their date, from a stream: rows (repeats included) and
    distinct files per day. Late and back-dated rows update their own day; a restarted
    stream neither loses nor double-counts rows."""
    work = work_folder(spark, "amendment_daily_counts", base, root)
    days = BatchParts(spark, f"{work}/days", "DAY date, forest_file_id string, n long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days.put(batch_id, batch.where(F.col("amend_status_date").isNotNull()).groupBy(
            F.to_date("amend_status_date").alias("DAY"), "forest_file_id").agg(F.count(F.lit(1)).alias("n")))

    run_to_end(stream_table(spark, base, "harvest_amend", SCHEMAS["harvest_amend"], files_per_batch), f"{work}/_checkpoint", handle)
    return days.read().groupBy("DAY").agg(F.sum("n").alias("AMENDMENTS"), F.count_distinct("forest_file_id").alias("FILES"))


def amendment_stream_first_in_year(spark: SparkSession, base: str, root: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Earliest amendment per file, permit and reporting year from a stream, with the rows
    counted, accepting rows however late they arrive. A missing permit is its own group."""
    work = work_folder(spark, "amendment_first_in_year", base, root)
    keys = ["FOREST_FILE_ID", "CUTTING_PERMIT_ID", "REPORTING_YEAR"]
    firsts = BatchParts(spark, f"{work}/firsts", "FOREST_FILE_ID string, CUTTING_PERMIT_ID string, REPORTING_YEAR int, "
                                                 "FIRST_AMEND timestamp_ntz, N_ROWS long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.toDF(*keys[:2], "day").withColumn("REPORTING_YEAR", R.reporting_year_of("day"))
        firsts.put(batch_id, dated.where(F.col("REPORTING_YEAR").isNotNull()).groupBy(*keys).agg(
            F.min("day").alias("FIRST_AMEND"), F.count(F.lit(1)).alias("N_ROWS")))

    run_to_end(stream_table(spark, base, "harvest_amend", SCHEMAS["harvest_amend"], files_per_batch), f"{work}/_checkpoint", handle)
    return firsts.read().groupBy(*keys).agg(F.min("FIRST_AMEND").alias("FIRST_AMEND"), F.sum("N_ROWS").alias("N_ROWS"))


def approx_hot_files(spark: SparkSession, base: str, share: float = 0.01, slack: float = 0.005,
                     root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Files carrying at least ``share`` of all amendment rows, from a stream, with a summary of
    fixed size: k counters (Misra and Gries 1982; merged per batch as in Agarwal et al., Mergeable
    Summaries, 2012). Each batch leaves the summary of all rows up to its own.

    Estimates undercount by at most n/(k+1). With k chosen so that bound is ``slack``/2, a file
    is reported when its estimate reaches (share - slack/2)·n: every file at or above ``share``
    is reported, none below ``share - slack`` is, and each estimate is within ``slack``·n."""
    k = int(2.0 / slack)
    work = work_folder(spark, "approx_hot_files", base, root)
    summary = BatchParts(spark, f"{work}/summary", "FOREST_FILE_ID string, EST_ROWS long")
    totals = BatchParts(spark, f"{work}/totals", "n long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("forest_file_id").alias("FOREST_FILE_ID")).agg(F.count(F.lit(1)).alias("EST_ROWS"))
        merged = summary.latest(before=batch_id).drop("batch").unionByName(counts).groupBy("FOREST_FILE_ID").agg(
            F.sum("EST_ROWS").alias("EST_ROWS"))
        # subtract the (k+1)-th largest count and keep what stays positive: at most k files
        top = merged.orderBy(F.col("EST_ROWS").desc()).limit(k + 1).agg(
            F.count(F.lit(1)).alias("m"), F.min("EST_ROWS").alias("low")).first()
        cut = int(top["low"]) if top["m"] > k else 0
        summary.put(batch_id, merged.withColumn("EST_ROWS", F.col("EST_ROWS") - cut).where(F.col("EST_ROWS") > 0))
        totals.put(batch_id, batch.agg(F.count(F.lit(1)).alias("n")))

    run_to_end(stream_table(spark, base, "harvest_amend", SCHEMAS["harvest_amend"], files_per_batch), f"{work}/_checkpoint", handle)
    n = totals.read().agg(F.sum("n")).first()[0] or 0
    return summary.latest().where(F.col("EST_ROWS") >= F.lit(n * (share - slack / 2))).select("FOREST_FILE_ID", "EST_ROWS")
