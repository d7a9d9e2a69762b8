"""Jobs stay exact when one key carries most rows (made-up rows with one hot permit)."""

import datetime as dt

from boreal.plans import amendments as A
from boreal.sources.tables import SCHEMAS


def test_timeline_with_one_hot_permit(spark, tmp_path):
    rows = [("HOT", "1", dt.datetime(2000, 1, 1) + dt.timedelta(hours=7 * i)) for i in range(3000)]
    rows += [(f"F{i}", None, dt.datetime(2001, 1, 1 + i % 20)) for i in range(200)]
    rows += rows[:50]  # repeats give one row each
    spark.createDataFrame(rows, SCHEMAS["harvest_amend"]).write.parquet(str(tmp_path / "harvest_amend.parquet"))
    df = A.harvest_amendment_timeline(spark, str(tmp_path), slices=8)
    hot = df.where("FOREST_FILE_ID = 'HOT'").orderBy("SEQ").collect()
    assert [r.SEQ for r in hot] == list(range(1, 3001))
    assert hot[0].DAYS_SINCE_PREV is None
    assert all(abs(r.DAYS_SINCE_PREV - 7 / 24) < 1e-9 for r in hot[1:])
    assert {r.N_TOTAL for r in hot} == {3000}
    cold = df.where("FOREST_FILE_ID = 'F3'").collect()
    assert len(cold) == 1 and cold[0].SEQ == 1 and cold[0].N_TOTAL == 1


def test_counts_with_one_hot_file(spark, tmp_path):
    rows = [("HOT", str(i % 3), dt.datetime(2020, 3, 1) + dt.timedelta(minutes=i)) for i in range(5000)]
    rows += [("COLD", None, dt.datetime(2020, 3, 1))] * 3
    spark.createDataFrame(rows, SCHEMAS["harvest_amend"]).write.parquet(str(tmp_path / "harvest_amend.parquet"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.amendment_counts_by_year(spark, str(tmp_path)).collect()}
    assert got[("HOT", 2020)] == (5000, 3)
    assert got[("COLD", 2020)] == (1, 1)
