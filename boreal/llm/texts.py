"""Shared pieces of the text operators: reading a table, per-document Arrow stages, caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary()}
SLICE = 256  # documents held as Python objects at a time


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_share(hashed: Column, share: Column | float) -> Column:
    """Whether a 64-bit hash falls within a share of all hashes, however small the share is."""
    return hashed / F.lit(2.0 ** 64) + 0.5 < share


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have, ignoring case as Spark does."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def map_texts(docs: DataFrame, id_col: str, text_col: str, start: Callable[[], Callable], fields: dict[str, str],
              empty_for_null: bool = True) -> DataFrame:
    """One row per document: its id, then the tuple that the task's function makes of its text.

    ``start`` runs once per task and returns that function, so models load once. ``fields`` maps
    the tuple's column names to types. Only the id and the text leave the scan."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [f("" if t is None and empty_for_null else t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)] + [pa.array(c, ARROW[k]) for c, k in zip(zip(*rows), fields.values())],
                    names=["id", *fields])

    out = source.mapInArrow(run, f"id {kind}, " + ", ".join(f"`{c}` {k}" for c, k in fields.items()))
    return out.withColumnRenamed("id", id_col)


class Memo(dict):
    """Results by key for keys that repeat, such as words. It is emptied when full and keeps
    no long keys, so its memory has a bound; what it returns never depends on its state."""

    def __init__(self, make: Callable, limit: int = 250_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
