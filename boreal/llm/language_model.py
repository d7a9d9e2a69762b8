"""Stupid-backoff language-model scores from n-gram counts over the whole corpus.

Documents are gathered in blocks of a few million words, and each block's texts are turned into
numbers once and written to the checkpoint folder. A block then sends the distinct n-grams it has
that may recur, with their counts, to the partition that their hash belongs to. There the counts of
all blocks are added up to the n-gram count table, and each block gets the totals of its own n-grams
back. Joined to the block's words in order, they give every word's score, summed per document. An n-gram
crosses the network once per block however often it occurs, so common n-grams load no partition. Those that
occur once, which are most, are told by a few bits of their hashes and never sent whole.

A word's score is its n-gram's count over its context's count, for the longest context with which
it occurs elsewhere; each context dropped costs a factor of 0.4. "Elsewhere" leaves the scored
occurrence itself out of every count, as all documents are both counted and scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .texts import read_table

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 2_000_000
PART_NGRAMS = 1_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, compressed. All first bytes come first, then all second ones, and so on, as each of these
    compresses by itself. Before them stand how many numbers there are, and each part's length."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    planes = numbers.astype(f"<u{width}").view("u1").reshape(-1, width).T
    parts = [pa.compress(np.ascontiguousarray(p).data, codec="zstd", asbytes=True) for p in planes]
    return bytes([width]) + np.array([len(numbers), *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    width = data[0]
    size, *lengths = np.frombuffer(data, "<u4", width + 1, 1).tolist()
    planes, at = np.empty((size, width), "u1"), 5 + 4 * width
    for i, length in enumerate(lengths):
        planes[:, i] = np.frombuffer(pa.decompress(data[at:at + length], size, codec="zstd"), "u1")
        at += length
    return planes.reshape(-1).view(f"<u{width}").astype(kind)


def blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(block, ids, sizes, n_words, words, vocabulary): documents' ids and numbers of words, all their words
    as indices, and the hashes these stand for."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    class Numbers(dict):
        def __missing__(self, word: bytes) -> int:
            self[word] = n = len(self)
            return n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            at, sizes, words, numbers = 0, [], [], Numbers()
            for i in range(batch.num_rows):
                found = (batch.column(1)[i].as_py() or "").lower().encode().split()
                sizes.append(len(found))
                words.append(np.fromiter(map(numbers.__getitem__, found), "<u4", len(found)))
                if i == batch.num_rows - 1 or sum(sizes[-1:]) + sum(map(len, words[:-1])) >= BLOCK_WORDS:
                    ids = batch.column(0).slice(at, len(sizes))
                    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], "<u8")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([made], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                         pa.array([packed(np.array(sizes, "<i8"))], pa.binary()), pa.array([sum(sizes)], pa.int64()),
                         pa.array([packed(np.concatenate(words))], pa.binary()), pa.array([packed(hashes)], pa.binary())],
                        names=["block", "ids", "sizes", "n_words", "words", "vocabulary"])
                    made, at, sizes, words, numbers = made + 1, i + 1, [], [], Numbers()
    return source.mapInArrow(run, f"block long, ids array<{kind}>, sizes binary, n_words long, words binary, vocabulary binary")


def stored_blocks(found: DataFrame) -> DataFrame:
    """Blocks written to the checkpoint folder in buckets, so that what is sent to a block comes to where it is
    read and blocks themselves aren't sent. The table's name is only needed until it is read."""
    spark, name = found.sparkSession, f"ngram_blocks_{uuid.uuid4().hex}"
    found.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option(
        "path", f"{checkpoint_dir(spark)}/{name}").saveAsTable(name, format="parquet")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, as they lie outside the warehouse
    return stored


def ngrams(words: np.ndarray, vocabulary: np.ndarray, sizes: np.ndarray, order: int) -> Iterator[tuple]:
    """For n = 1 to ``order``: where n-grams start (within a document), and their hashes."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    one = vocabulary[words]
    starts, key = np.arange(len(words)), one
    for n in range(1, order + 1):
        if n > 1:
            keep = starts + n - 1 < ends[starts]
            starts, key = starts[keep], key[keep]
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + one[starts + n - 1]
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        yield starts, key


def arrays(row: dict) -> tuple:
    return unpacked(row["words"], "<u4"), unpacked(row["vocabulary"], "<u8"), unpacked(row["sizes"], "<i8")


def messages(kept: list[tuple], n: int, block: int, **data: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _, _ in kept], pa.int32()), pa.array([n] * len(kept), pa.int32()),
         pa.array([block] * len(kept), pa.int64()), *(pa.array(map(packed, x), pa.binary()) for x in data.values())],
        names=["part", "n", "block", *data])


def recurring_ngrams(stored: DataFrame, total: int, order: int = ORDER) -> DataFrame:
    """(part, n, block, sent, ngrams, counts): for each block and part of all hashes, which of the block's distinct
    n-grams may occur more than once in the corpus of ``total`` words, and the hashes and counts of these.

    Most n-grams occur once. To find them, blocks first send only so many leading bits of each hash that few
    different n-grams share them, and learn which ones came more than once."""
    parts = max(1, -(-total // PART_NGRAMS))
    lowest = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    rest = np.uint64(64 - min(64, total.bit_length() + 3))

    def by_part(found: np.ndarray) -> list[tuple]:
        cuts = [*np.searchsorted(found, lowest), len(found)]
        return [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for n, (_, key) in enumerate(ngrams(*arrays(row), order), 1):
                    found = np.unique(key)
                    kept, start = by_part(found), found >> rest
                    yield messages(kept, n, row["block"], starts=[np.diff(start[a:b], prepend=lowest[p] >> rest) for p, a, b in kept])

    def answer(table: pa.Table) -> pa.Table:
        starts = [np.cumsum(unpacked(x, "<u8"), dtype="<u8") for x in table["starts"].to_pylist()]
        _, where, counts = np.unique(np.concatenate(starts), return_inverse=True, return_counts=True)
        again = np.split(counts[where] > 1, np.cumsum([len(s) for s in starts])[:-1])
        return table.drop_columns("starts").append_column("again", pa.array(map(packed, again), pa.binary()))

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        row, back, sent = left.to_pylist()[0], right.sort_by("part").to_pydict(), []
        for n, (_, key) in enumerate(ngrams(*arrays(row), order), 1):
            found, counts = np.unique(key, return_counts=True)
            again = (counts > 1) | np.concatenate(
                [np.empty(0, bool), *(unpacked(x, "?") for x, m in zip(back["again"], back["n"]) if m == n)])
            kept = by_part(found)
            sent.append(messages(
                kept, n, row["block"], sent=[again[a:b] for _, a, b in kept],
                ngrams=[np.diff(found[a:b][again[a:b]], prepend=lowest[p]) for p, a, b in kept],
                counts=[counts[a:b][again[a:b]] for _, a, b in kept]))
        return pa.Table.from_batches(sent)

    answers = (stored.mapInArrow(ask, "part int, n int, block long, starts binary")
               .groupBy("part", "n").applyInArrow(answer, "part int, n int, block long, again binary"))
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        send, "part int, n int, block long, sent binary, ngrams binary, counts binary")


def score_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """(id, n_words, log_score) for every row: the natural logarithms of its words' scores, summed.
    Words are lower-cased runs without ASCII white space. A null text or one without words has
    0 words and a sum of 0. Repeated rows count, and are scored, each."""
    stored = stored_blocks(blocks(docs, id_col, text_col))
    total = int(stored.agg(F.sum("n_words")).first()[0] or 0)
    kind = stored.schema["ids"].dataType.elementType.simpleString()

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, "<u8"), dtype="<u8") for x in table["ngrams"].to_pylist()]  # sent as steps
        counts = np.concatenate([unpacked(x, "<i8") for x in table["counts"].to_pylist()])
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        found = np.split(np.bincount(where, counts).astype("<i8")[where], np.cumsum([len(k) for k in keys])[:-1])
        totals = []
        for sent, some in zip(table["sent"].to_pylist(), found):
            sent = unpacked(sent, "?")
            every = np.ones(len(sent), "<i8")
            every[sent] = some
            totals.append(packed(every))
        return table.select(["part", "n", "block"]).append_column("totals", pa.array(totals, pa.binary()))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        words, vocabulary, sizes = arrays(row)
        back = right.sort_by("part").to_pydict()
        best = np.zeros(len(words))
        context = np.full(len(words), max(total - 1, 1))
        for n, (starts, key) in enumerate(ngrams(words, vocabulary, sizes, order), 1):
            counts = np.concatenate([unpacked(x, "<i8") for x, m in zip(back["totals"], back["n"]) if m == n]
                                    or [np.empty(0, "<i8")])
            others = counts[np.unique(key, return_inverse=True)[1]] - 1
            seen, last = others > 0, starts + n - 1
            dropped = np.minimum(order - n, starts - (np.cumsum(sizes) - sizes)[np.searchsorted(np.cumsum(sizes), starts, "right")])
            value = np.log(np.maximum(others, BACKOFF) / context[starts]) + dropped * np.log(BACKOFF)
            use = seen | (n == 1)
            best[last[use]] = value[use]
            context = np.ones(len(words), np.int64)
            context[starts] = np.maximum(others, 1)
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), best, len(sizes))
        return pa.table({"id": left["ids"].combine_chunks().flatten(), "n_words": pa.array(sizes), "log_score": pa.array(sums)})

    totals = recurring_ngrams(stored, total, order).groupBy("part", "n").applyInArrow(
        add_up, "part int, n int, block long, totals binary")
    return (stored.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_words long, log_score double").withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Words, summed log score and perplexity of every document; fluent text has a low perplexity."""
    found = score_corpus(read_table(spark, folder, "documents"))
    return found.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
