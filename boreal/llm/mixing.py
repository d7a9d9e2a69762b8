"""Mixes documents from many sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated while its target asks for more.
A document's virtual finish time is the number of its source's words up to its end, divided by the
source's target. Served in the order of these times, all sources advance in proportion to their
targets, so any prefix of the mix holds them in the right shares, and the whole mix ends at time 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreal.session import cut_lineage

from .order import group_key, running_totals
from .texts import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
SEED = 20240901


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most_passes: int) -> DataFrame:
    """``sources`` (group, total) with ``target``: words by weight, ``share`` times all words together.

    Sources take the ``weights`` in turn, in the order of their keys. None exceeds ``most_passes``
    times its own words; what one can't take goes to the others by weight. Only the common level,
    the words for a weight of 1, comes to the driver."""
    ranked = running_totals(sources.select("group", F.col("total").alias("words")).select(
        F.lit("").alias("group"), F.col("group").alias("source"), "words"), ["source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    found = cut_lineage(ranked.select("source", "words", weight.alias("weight"), (F.col("words") * most_passes).alias("most")))
    budget = share * (found.agg(F.sum("words")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        taken, open_weight = found.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (taken or 0)) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return found.select(F.col("source").alias("group"), F.col("words").alias("total"),
                        F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def queue_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES,
                    seed: int = SEED) -> DataFrame:
    """(id, size, total, target, before, row) for every document: its words, those of its source, the
    source's target, the words queued before it, and a number of its own.

    A null text has no words. Documents without a source form one, the last. The shuffle follows a
    hash of id and seed, so reruns agree; rows that are equal in id and size may stand for each other."""
    key = F.col(id_col)
    sized = docs.select(group_key(F.col(source_col), nulls_last=True).alias("group"), key.alias("id"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(key, F.lit(seed)).alias("draw"), F.monotonically_increasing_id().alias("row"))
    return cut_lineage(running_totals(sized, ["draw", "id", "size"], "size",
                                      lambda groups: source_targets(groups, weights, share, most_passes)))


def serve(queued: DataFrame, most_passes: int = MOST_PASSES, budget: int | None = None) -> DataFrame:
    """The mix in its order: (row, pass, finish, before, words), ``before`` being the words ahead of it.

    A document in service at time 1 is cut there, so each source gives its target to the word. With a
    smaller ``budget`` in words the mix ends there; each source's part is then right to within a document."""
    start = F.col("before") + F.col("pass") * F.col("total")
    words = F.least("size", F.floor("target") - start)
    served = queued.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))).select(
        F.lit("").alias("group"), "row", "pass", ((start + words) / F.col("target")).alias("finish"), words.alias("words")).where("words > 0")
    mix = running_totals(served, ["finish", "row", "pass"], "words").select("row", "pass", "finish", "before", "words")
    if budget is None:
        return mix
    return mix.where(F.col("before") < budget).withColumn("words", F.least("words", budget - F.col("before")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    queued = queue_documents(read_table(spark, folder, "documents"))
    taken = serve(queued).groupBy("row").agg(F.sum("words").alias("taken"))
    return queued.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", F.col("total").alias("source_size"), "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
