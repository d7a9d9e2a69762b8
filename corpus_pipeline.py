"""Turns the table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all rows that its predecessor kept; ``folder``
holds the other tables. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreal.llm import packing, personal_data, quality, simhash, toxicity
from boreal.llm.texts import read_table, unused_name
from boreal.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    into = unused_name(docs, "quality")
    return quality.measure_quality(docs, into=into).where(F.col(into)["kept"]).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic. Whole rows pass the grader, so no join brings them back."""
    model = toxicity.ToxicityModel(docs, read_table(spark, folder, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.grade_toxicity(rows, model, id_col="row").where("not toxic").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id. Rows are told apart by id
    and text, so repeated rows leave one and rows without an id are grouped like others."""
    a, b = unused_name(docs, "key_id"), unused_name(docs, "key_text")
    keyed = docs.withColumns({a: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), b: F.xxhash64("text")})
    groups = simhash.near_duplicate_groups(
        keyed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(a).alias("a"), F.col(b).alias("b")).alias("key"), "text"),
        id_col="key")
    kept = groups.where("key <=> component_id").select(F.col("key.a").alias(a), F.col("key.b").alias(b)).distinct()
    return keyed.join(kept, [a, b], "left_semi").dropDuplicates([a, b]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the lengths brought up to date."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece's place in the training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return packing.pack_documents(docs, f.read())


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order. Each result is written to the checkpoint folder and read again, so a
    lost executor never repeats an earlier stage."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
