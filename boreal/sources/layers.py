"""Other ways in: vector layers in Parquet, CSV or JSON files, and tables read over JDBC.

Both return the same shape the reports use: the source's columns plus the decoded ``geom``
struct and its ``geom_fault``, so any table that carries WKT text can feed the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions import geometry as G

FORMATS = ("parquet", "csv", "json")


def read_layer(spark: SparkSession, path: str, fmt: str, geometry_col: str, family: str,
               schema: T.StructType | None = None, srid: int = 3005) -> DataFrame:
    """Read a layer of ``fmt`` (parquet, csv with a header, or json lines) whose geometry is
    WKT in ``geometry_col``. CSV and JSON need a declared ``schema``; nothing is inferred."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported layer format {fmt!r}; use one of {FORMATS}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt != "parquet":
        raise ValueError("csv and json layers need a declared schema")
    if fmt == "csv":
        reader = reader.option("header", "true")
    return G.with_geometry(reader.format(fmt).load(path), geometry_col, family, "geom", srid)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *, geometry_col: str | None = None,
              family: str = "polygon", partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None, fetch_size: int = 10_000,
              properties: dict | None = None, srid: int = 3005) -> DataFrame:
    """Read a database table (or a parenthesized query with an alias) in parallel slices of
    ``partition_column``; geometry must arrive as WKT text (for example from the database's
    WKT conversion function) in ``geometry_col``. Filters and column choices made on the
    result are pushed to the database by Spark. Credentials come in ``properties``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query) \
        .option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    if geometry_col:
        df = G.with_geometry(df, geometry_col, family, "geom", srid)
    return df
