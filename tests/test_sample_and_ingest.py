"""Stratified sample exactness, quantile ranks, schema and coordinate-system rejection."""

import math

import pytest
from pyspark.sql import functions as F

from boreal.plans import ingest, stats
from boreal.sources import tables as TB


def test_qa_sample_is_exact_and_repeatable(spark, data_root):
    base = f"{data_root}/sf0.01"
    a = stats.qa_sample(spark, base, 0.01, 7)
    b = stats.qa_sample(spark, base, 0.01, 7)
    rows = a.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert len({r["FEATURE_ID"] for r in rows}) == len(rows)
    h = TB.read_table(spark, base, "harvest_auth").select("feature_id", "admin_district_code").distinct()
    sizes = {r[0]: r[1] for r in h.groupBy("admin_district_code").count().collect()}
    got = {}
    for r in rows:
        got[r["STRATUM"]] = got.get(r["STRATUM"], 0) + 1
    assert got == {k: math.ceil(0.01 * n) for k, n in sizes.items()}
    real = {(r[0], r[1]) for r in h.collect()}
    assert all((r["FEATURE_ID"], r["STRATUM"]) in real for r in rows)


def test_quantile_ranks(spark, data_root):
    q = {r["DISTRICT"]: r for r in stats.harvest_area_quantiles(spark, f"{data_root}/sf0.01").collect()}
    assert q["DSI"]["P10"] <= q["DSI"]["P50"] <= q["DSI"]["P90"] <= q["DSI"]["P99"]


def test_district_holdout(spark, data_root):
    assert stats.district_holdout_accuracy(spark, f"{data_root}/sf0.01") >= 0.85


def test_schema_mismatch_is_rejected(spark, tmp_path):
    bad = spark.createDataFrame([("A", 1)], "forest_file_id string, cutting_permit_id int")
    bad.write.parquet(str(tmp_path / "harvest_amend.parquet"))
    with pytest.raises(TB.SchemaMismatch):
        TB.read_table(spark, str(tmp_path), "harvest_amend")


def test_zone_layer_in_other_srid_fails(spark, data_root, tmp_path):
    with pytest.raises(TB.SridMismatch):
        ingest.ingest_zone_layers(spark, f"{data_root}/sf0.001", root=str(tmp_path),
                                  srids={"nation_areas": 4326})


def test_ingest_counts(spark, data_root, tmp_path):
    out = {r["TABLE_NAME"]: r for r in ingest.ingest_authorization_tables(spark, f"{data_root}/odd", root=str(tmp_path)).collect()}
    h = TB.read_table(spark, f"{data_root}/odd", "harvest_auth")
    assert out["harvest_auth"]["INPUT_ROWS"] == h.count()
    assert out["harvest_auth"]["REPEATED_ROWS"] == h.count() - h.distinct().count()
    assert out["harvest_amend"]["QUARANTINED_ROWS"] == 0
    kept = spark.read.parquet(f"{tmp_path}/ingest/validated/harvest_auth").count()
    quarantined = spark.read.parquet(f"{tmp_path}/ingest/quarantine/harvest_auth")
    assert kept + quarantined.count() == h.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
