"""Layers read from CSV and JSON files written by the test (made-up shapes and names)."""

import pytest
from pyspark.sql import types as T

from boreal.sources.layers import read_layer

SCHEMA = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("wkt", T.StringType())])
ROWS = [(1, "North", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), (2, "Cut", "POLYGON ((0 0, 1 0")]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_read_layer(spark, tmp_path, fmt):
    path = str(tmp_path / fmt)
    df = spark.createDataFrame(ROWS, SCHEMA)
    (df.write.option("header", "true").csv(path) if fmt == "csv" else df.write.json(path))
    got = {r["zone_id"]: r for r in read_layer(spark, path, fmt, "wkt", "polygon", SCHEMA).collect()}
    assert got[1]["geom_fault"] is None and got[1]["geom"]["xmax"] == 10.0
    assert got[2]["geom_fault"] == "unparseable"


def test_read_layer_needs_schema_for_text_formats(spark, tmp_path):
    with pytest.raises(ValueError):
        read_layer(spark, str(tmp_path), "csv", "wkt", "polygon")
    with pytest.raises(ValueError):
        read_layer(spark, str(tmp_path), "shapefile", "wkt", "polygon", SCHEMA)
