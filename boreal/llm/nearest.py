"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by a few Gaussian projections, shifted and cut into cells of equal width.
A query looks into its own bucket and into perturbed ones, in the order of how likely they are to
hold neighbours: the nearer the query lies to the cells' borders that separate it from a bucket,
the earlier the bucket comes. Rows found in the buckets of all tables are merged and ranked by
their exact inner products. Queries whose buckets hold too few rows are compared with all rows.

Largest inner products are made nearest distances by one more component: rows are scaled by the
longest norm and completed to length one, queries are scaled to length one and get a zero.

Buckets are joined in blocks of bounded numbers of rows and queries, so a common vector, or one
bucket that holds a third of all rows, spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .texts import read_table

TABLES, HASHES, WIDTH, PROBES = 4, 3, 1.0, 48
REACH = 3  # cells by which a probe may differ from the query's own in each projection
BLOCK_ROWS = 4_000


class Hashing:
    """The projections of every table for vectors of ``dim`` components."""

    def __init__(self, dim: int, seed: int):
        rng = np.random.default_rng([seed, dim])
        self.lines = rng.standard_normal((TABLES, dim + 1, HASHES))
        self.shift = rng.random((TABLES, 1, HASHES))
        self.steps = np.array(list(product(range(-REACH, REACH + 1), repeat=HASHES)))

    def places(self, unit: np.ndarray, table: int) -> np.ndarray:
        return unit @ self.lines[table] / WIDTH + self.shift[table]

    def code(self, cells: np.ndarray) -> np.ndarray:
        return ((cells + 500) * 1000 ** np.arange(HASHES)).sum(axis=-1)

    def buckets(self, unit: np.ndarray, table: int) -> np.ndarray:
        return self.code(np.floor(self.places(unit, table)).astype(np.int64))[:, None]

    def probes(self, unit: np.ndarray, table: int) -> np.ndarray:
        at = self.places(unit, table)
        own = np.floor(at)
        inside = (at - own)[:, None]
        away = np.where(self.steps > 0, self.steps - inside, np.where(self.steps < 0, inside - self.steps - 1, 0))
        first = np.argsort((away ** 2).sum(axis=2), axis=1, kind="stable")[:, :PROBES]
        return self.code(own[:, None].astype(np.int64) + self.steps[first])


def hashed(vectors: DataFrame, longest: float, queries: bool, seed: int) -> DataFrame:
    """(dim, table, bucket, id, v): a row for each bucket that a vector is in or is to look into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Hashing] = {}
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                v = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim)
                norm = np.linalg.norm(v, axis=1, keepdims=True)
                unit = (np.hstack([v / norm, 0 * norm]) if queries else
                        np.hstack([v / longest, np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))]))
                h = known.setdefault(int(dim), Hashing(int(dim), seed))
                for table in range(TABLES):
                    found = (h.probes if queries else h.buckets)(unit, table)
                    at = pa.array(np.repeat(rows, found.shape[1]))
                    n = len(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, dim), pa.int32()), pa.array(np.full(n, table), pa.int32()),
                         pa.array(found.ravel(), pa.int64()), batch.column(0).take(at), lists.take(at)],
                        names=["dim", "table", "bucket", "id", "v"])
    return vectors.mapInArrow(run, "dim int, table int, bucket long, id long, v array<double>")


def compare(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): for every query, the ``k`` best other rows of each block in its buckets."""
    key = ["dim", "table", "bucket"]
    sizes = (stored.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
             .join(asked.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks")), key))
    own = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    stored = stored.join(sizes, key).select(
        *key, (own % F.col("row_blocks")).cast("int").alias("r"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("q"), "id", "v")
    asked = asked.join(sizes, key).select(
        *key, F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("r"), (own % F.col("query_blocks")).cast("int").alias("q"), "id", "v")

    def matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        v = t["v"].combine_chunks()
        return t["id"].to_numpy(), v.flatten().to_numpy().reshape(t.num_rows, -1)

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, v = matrix(left)
            order = np.argsort(ids)
            ids, v = ids[order], v[order]
            for query, q in zip(*matrix(right)):
                rough = v @ q
                rough[ids == query] = -np.inf
                limit = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= limit - 1e-9 * (1 + abs(limit)) if np.isfinite(limit) else rough > -np.inf))
                score = (v[near] * q).sum(axis=1)  # one order of adding for each pair, wherever it meets
                first = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(first), query), ids[near][first], score[first]))
        parts = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})
    block = [*key, "r", "q"]
    return stored.groupBy(block).cogroup(asked.groupBy(block)).applyInArrow(best, "query_id long, id long, score double")


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            seed: int = 11) -> DataFrame:
    """(query_id, rank, id, score): for every row where the column ``is_query`` holds, its ``k``
    nearest other rows found, or all if there are fewer, by the inner product in double precision;
    ties go to the smaller id.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no part,
    nor do rows without an id. Of rows that share an id, the one whose vector sorts first counts.
    Vectors of different lengths are never compared."""
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & usable)
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(v.cast("array<double>")).alias("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 1.0
    queries = rows.where(is_query(F.col("id")))

    def ranked(found: DataFrame) -> DataFrame:
        # a pair that several tables found has the same score each time, so it takes one dense rank
        rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).distinct()

    def in_one_bucket(vectors: DataFrame) -> DataFrame:
        return vectors.select(F.size("v").alias("dim"), F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"),
                              F.col("id").alias("id"), F.col("v").alias("v"))

    found = cut_lineage(ranked(compare(hashed(rows, longest, False, seed), hashed(queries, longest, True, seed), k)))
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = cut_lineage(queries.join(enough, F.col("id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        found = ranked(found.drop("rank").unionByName(compare(in_one_bucket(rows), in_one_bucket(short), k)))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), lambda i: i % 20 == 0)
