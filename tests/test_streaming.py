"""Stream jobs: results equal a batch computation, restarts add nothing, replays are ignored."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from boreal.sources.tables import SCHEMAS
from boreal.streaming import amendments as SA


def _amend_rows():
    rows = []
    for i in range(400):
        f = "HOT" if i % 3 == 0 else f"F{i % 37}"              # made-up file ids; one is hot
        p = None if i % 11 == 0 else str(i % 4)
        d = None if i % 29 == 0 else dt.datetime(2020 + i % 5, 1 + i % 12, 1 + i % 28, i % 3)
        rows.append((f, p, d))
    rows += rows[:25]                                           # repeated rows
    rows.append(("LATE", "1", dt.datetime(1999, 8, 31, 0, 0, 1)))  # in no reporting year
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream_tables")
    df = spark.createDataFrame(_amend_rows(), SCHEMAS["harvest_amend"])
    # several files, delivered as several micro-batches in an arbitrary order
    df.repartition(5).write.parquet(f"{base}/harvest_amend.parquet")
    return str(base), df


def test_daily_counts_and_restart(spark, tables, tmp_path):
    base, df = tables
    want = {(r[0], r[1], r[2]) for r in df.where("amend_status_date IS NOT NULL").groupBy(
        F.to_date("amend_status_date")).agg(F.count(F.lit(1)), F.count_distinct("forest_file_id")).collect()}
    first = SA.amendment_stream_daily_counts(spark, base, root=str(tmp_path), files_per_batch=1)
    assert {tuple(r) for r in first.collect()} == want
    again = SA.amendment_stream_daily_counts(spark, base, root=str(tmp_path), files_per_batch=1)
    assert {tuple(r) for r in again.collect()} == want


def test_first_in_year(spark, tables, tmp_path):
    base, df = tables
    got = SA.amendment_stream_first_in_year(spark, base, root=str(tmp_path), files_per_batch=2)
    rows = {(r[0], r[1], r[2]): (r[3], r[4]) for r in got.collect()}
    assert ("LATE", "1", 1999) not in rows and ("LATE", "1", 2000) not in rows
    hot = [v for k, v in rows.items() if k[0] == "HOT"]
    assert hot and all(n >= 1 for _, n in hot)
    total = df.where("amend_status_date IS NOT NULL AND NOT (month(amend_status_date) = 8 AND "
                     "day(amend_status_date) = 31 AND hour(amend_status_date) + minute(amend_status_date) "
                     "+ second(amend_status_date) > 0)").count()
    assert sum(n for _, n in rows.values()) == total


def test_hot_files_guarantee(spark, tables, tmp_path):
    base, df = tables
    n = df.count()
    got = {r[0]: r[1] for r in SA.approx_hot_files(spark, base, root=str(tmp_path), files_per_batch=1).collect()}
    exact = {r[0]: r[1] for r in df.groupBy("forest_file_id").count().collect()}
    for f, c in exact.items():
        if c >= 0.01 * n:
            assert f in got
        if c < 0.005 * n:
            assert f not in got
    for f, est in got.items():
        assert abs(est - exact[f]) <= 0.005 * n and est <= n


def test_each_folder_of_tables_has_its_own_progress(spark, tables, tmp_path):
    other = tmp_path / "other"
    spark.createDataFrame([("F1", "1", dt.datetime(2024, 5, 1))], SCHEMAS["harvest_amend"]).write.parquet(f"{other}/harvest_amend.parquet")
    root = str(tmp_path / "work")
    for job in (SA.amendment_stream_daily_counts, SA.amendment_stream_first_in_year, SA.approx_hot_files):
        n = job(spark, tables[0], root=root).count()
        assert job(spark, str(other), root=root).count() == 1
        assert job(spark, tables[0], root=root).count() == n > 1
