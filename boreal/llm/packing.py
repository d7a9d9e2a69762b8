"""Best-fit packing of documents into training sequences, in rounds over residual bins.

Every partition packs its pieces by best fit: longest first, each into the bin with the least room
that still takes it. Bins that are nearly full are done. The others travel on as single items to
fewer partitions, where the next round packs them with the underfull bins of their neighbours.
Rounds end when one partition has packed all that was left or a round no longer saves bins.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import cut_lineage
from .texts import read_table

SEQUENCE = 2048
END_ID = 0
NEARLY_FULL = 0.999
BLOCK = 100_000  # items that one task packs together
FAN_IN = 8
SLICE = 1_024  # documents whose words are looked up together


@lru_cache(maxsize=2)
def tokenizer(file: bytes) -> Tokenizer:
    return Tokenizer.from_str(file.decode())


class WordIds(dict):
    """Packed token ids by word. The tokenizer drops white space and splits at it, so a text's ids
    are those of its words in turn. Each distinct word of a batch is looked up once, and new ones
    are encoded together. Emptied when full; long words are not kept."""

    def __init__(self, file: bytes, limit: int = 800_000, longest: int = 64):
        super().__init__()
        self.tokenizer, self.limit, self.longest = tokenizer(file), limit, longest

    def encode(self, texts: pa.Array) -> list[bytes]:
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), "([A-Za-z])([.,])", r"\1 \2")  # it splits there too
        split = pc.ascii_split_whitespace(apart)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        packed = list(map(self.get, words))
        fresh = [i for i, ids in enumerate(packed) if ids is None]
        if len(self) + len(fresh) > self.limit:
            self.clear()
        for i, e in zip(fresh, self.tokenizer.encode_batch_fast([words[i] for i in fresh], add_special_tokens=False)):
            packed[i] = np.array(e.ids, "<u4").tobytes()
            if len(words[i]) <= self.longest:
                self[words[i]] = packed[i]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        by_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<u4")))
        in_turn = by_word.take(coded.indices)
        ids, cuts = in_turn.flatten().to_numpy(), in_turn.offsets.to_numpy()
        firsts = split.offsets.to_numpy()
        cuts = cuts[firsts - firsts[0]] - cuts[0]
        return [ids[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_ids(file: bytes) -> WordIds:
    """One for all tasks that a Python worker runs, so common words are encoded once."""
    return WordIds(file)


def token_pieces(docs: DataFrame, tokenizer_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every text's ids and an end id, cut only if longer
    than ``size``. A null text is packed like an empty one, as its end id alone."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = []
                for i, ids in enumerate(known.encode(part.column(1))):
                    ids += end
                    rows += [(i, n, s // 4, len(ids[s:s + 4 * size]) // 4, zlib.crc32(ids[s:s + 4 * size]))
                             for n, s in enumerate(range(0, len(ids), 4 * size))]
                row, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"])
    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(levels: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers. The open bins are kept by room, and the bits of one integer tell
    which rooms there are, so the tightest fit is found at once."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for item in sorted(range(len(levels)), key=lambda i: (-levels[i], i)):
        need = levels[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(item)
        else:
            room, b = size, len(bins)
            bins.append([item])
        if left := room - need:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins


def pack_round(bins: DataFrame, size: int, number: int) -> DataFrame:
    """One best-fit round within each partition over bins (level, sequence_id, members)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        first = (number << 56) + (TaskContext.get().partitionId() << 32)

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal made
            table = pa.Table.from_batches(held).combine_chunks()
            levels = table["level"].to_numpy()
            found = best_fit(levels.tolist(), size)
            order = np.array([i for b in found for i in b])
            starts = np.cumsum(levels[order]) - levels[order]  # counted on through all bins
            opens = np.cumsum([0] + [len(b) for b in found])
            shift = starts - np.repeat(starts[opens[:-1]], np.diff(opens))
            lists = table["members"].combine_chunks().take(pa.array(order))
            lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
            counts = np.diff(lists.offsets.to_numpy())
            members = lists.flatten()
            kept = {f.name: members.field(f.name) for f in members.type}
            kept["offset"] = pa.array(kept["offset"].to_numpy() + np.repeat(shift, counts), pa.int64())
            ends = np.concatenate([[0], np.cumsum(counts)])[opens]
            merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                list(kept.values()), fields=[members.type.field(n) for n in kept]))
            totals = np.add.reduceat(levels[order], opens[:-1])
            ids = pa.array(first + made + np.arange(len(found)), pa.int64())
            made += len(found)
            return pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), ids, merged],
                                              names=["level", "sequence_id", "members"])
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                yield packed(held)
                held, rows = [], 0
        if rows:
            yield packed(held)
    return bins.mapInArrow(run, bins.schema)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """(columns of ``pieces``, sequence_id, offset): every row's place in a sequence of at most
    ``size`` tokens. ``pieces`` has a column ``length`` between 1 and ``size``; other columns
    pass through. Each round is written to the checkpoint folder, so sequences stay the same
    if an executor is lost."""
    columns = [c for c in pieces.columns if c not in ("offset", "sequence_id")]
    bins = pieces.select(F.col("length").cast("long").alias("level"), F.lit(0).cast("long").alias("sequence_id"),
                         F.array(F.struct(*columns, F.lit(0).cast("long").alias("offset"))).alias("members"))
    done, number, parts = [], 0, None
    before = None
    while True:
        packed = cut_lineage(pack_round(bins, size, number))
        open_bins = packed.where(F.col("level") < int(NEARLY_FULL * size))
        left, tokens = open_bins.agg(F.count("*"), F.coalesce(F.sum("level"), F.lit(0))).first()
        last = left <= 1 or parts == 1 or before is not None and left > 0.99 * before
        done.append(packed if last else packed.where(F.col("level") >= int(NEARLY_FULL * size)))
        if last:
            break
        parts = max(1, (parts or packed.rdd.getNumPartitions()) // FAN_IN, -(-left // BLOCK))
        bins, before, number = open_bins.repartition(parts, "sequence_id"), left, number + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("sequence_id", F.explode("members").alias("m")).select(
        *[F.col("m")[c].alias(c) for c in columns], "sequence_id", F.col("m")["offset"].alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row."""
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, id_col, text_col, size))
    return pack(pieces, size).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return pack_documents(read_table(spark, folder, "documents"), f.read())
