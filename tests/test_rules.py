"""Reporting-year window, status rules, tenure text, editor rule and labels."""

import datetime as dt

from pyspark.sql import functions as F

from boreal.functions import rules as R


def ts(*a):
    return dt.datetime(*a)


def test_reporting_year(spark):
    rows = [(ts(2024, 9, 1),), (ts(2025, 8, 31),), (ts(2025, 8, 31, 0, 0, 1),), (ts(2024, 8, 31, 23),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(R.reporting_year_of("t")).collect()]
    assert got == [2025, 2025, None, None, None]
    inside = [r[0] for r in df.select(R.in_reporting_year("t", 2025)).collect()]
    assert inside == [True, True, False, False, None]


def test_status_rules(spark):
    rows = [(ts(2025, 2, 1), ts(2025, 2, 6)), (ts(2025, 2, 1), ts(2025, 2, 6, 0, 0, 1)), (None, ts(2025, 1, 1)),
            (ts(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    harvest = [r[0] for r in df.select(R.harvest_status("a", "b")).collect()]
    assert harvest == ["New", "Amended", "New", "New"]
    road = [r[0] for r in df.select(R.road_status("b", "a")).collect()]
    assert road == ["Amended", "New", "Amended", "Amended"]


def test_counter_region_tenure(spark):
    df = spark.createDataFrame([(0, "DSI", 2020, 2020), (None, None, 2020, None), (3, "dsi", 2020, 2024),
                                (1, " DSI", 2025, 2024)], "c int, d string, s int, e int")
    df = df.select(R.counter_status("c").alias("st"), R.region_of("d").alias("rg"),
                   R.tenure_label(F.col("e") - F.col("s")).alias("tn"))
    assert [tuple(r) for r in df.collect()] == [("New", "South", "1"), ("Amended", "North", "N/A"),
                                                ("Amended", "North", "4"), ("Amended", "North", "-1")]


def test_editor_rule_and_labels(spark):
    # made-up editor account names for the test
    df = spark.createDataFrame([("X_DATAFIX",), ("datafix2",), ("DataFix",), (None,), ("USER",)], "e string")
    assert [r[0] for r in df.select(R.passes_editor_rule("e")).collect()] == [False, False, True, False, True]
    lab = spark.createDataFrame([("A1", None), ("A1", "7")], "f string, p string")
    assert [r[0] for r in lab.select(R.amendment_label("f", "p")).collect()] == ["A1 ", "A1 7"]
    fas = spark.createDataFrame([("R1 2", None, "2")], "l string, a int, s string")
    assert fas.select(R.file_amend_section("l", "a", "s")).first()[0] == "R1 2, Amendment , Road Associated: 2"
