"""SimHash near-duplicates through deletion-variant signatures.

A text's fingerprint has a bit set where more than half of its shingles' hashes have it set.
Fingerprints that differ in at most ``distance`` bits are linked, and documents reachable by links
form a group. To find the links, the 64 bits are cut into so few segments that linked fingerprints
differ by at most one bit in one of them. Every fingerprint is indexed by each segment as it is
and by each variant with one bit left out; an equality join brings together those that share an
entry, and their full distance is checked in the join.

Equal fingerprints count once, so exact copies cost nothing. An index entry shared by more than
``most_shared`` fingerprints would make too many pairs. Those fingerprints are linked another exact
way: two of them are within the distance just if some bit pattern lies within half of it from
both (for an odd distance, one bit further from one of them). So each emits all patterns that near
and is tied to the smallest fingerprint within half the distance of the same pattern.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import cut_lineage
from .texts import map_texts, read_table

BITS, SEED = 64, 42


def fingerprint(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 if the text has no word."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones, block = np.zeros(BITS, np.int64), 1 << 16
    for i in range(0, len(starts), block):
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED)
                           for a, b in zip(starts[i:i + block], ends[i:i + block])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint) for every row; a null text has no words."""
    return map_texts(docs, id_col, text_col, lambda: lambda text: (fingerprint(text, shingle),), {"fingerprint": "long"})


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def index_entries(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, slot, entry, bit): a slot per segment and bit left out, -1 for none."""
    segments = distance // 2 + 1  # so that one segment has at most one of the differing bits
    cuts = [BITS * i // segments for i in range(segments + 1)]
    slots = []
    for s, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        slots.append(f"named_struct('slot', {s * BITS + BITS * BITS}, 'entry', fingerprint & {signed(mask)}L, 'bit', -1)")
        slots += [f"named_struct('slot', {b}, 'entry', fingerprint & {signed(mask ^ (1 << b))}L, "
                  f"'bit', int(shiftrightunsigned(fingerprint, {b}) & 1))" for b in range(low, high)]
    return prints.select("fingerprint", F.expr(f"inline(array({', '.join(slots)}))"))


def links(prints: DataFrame, distance: int, most_shared: int = 2_000) -> DataFrame:
    """(src, dst) pairs of distinct ``prints`` that connect all fingerprints whose groups are
    connected by distances of at most ``distance`` bits.

    Each fingerprint becomes dozens of rows, which estimates of a table's size don't know. So the
    fingerprints are spread over all tasks first, and no join may broadcast what they become."""
    spark = prints.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    entries = index_entries(prints.repartition(tasks, F.xxhash64("fingerprint")), distance)
    crowded = cut_lineage(entries.groupBy("slot", "entry").count().where(F.col("count") > most_shared).select("slot", "entry"))
    some = crowded.limit(1).count() > 0
    if some:
        apart = entries.join(crowded, ["slot", "entry"], "left_semi").select("fingerprint").distinct()
        entries = entries.join(crowded, ["slot", "entry"], "left_anti")
    one = entries.select("slot", "entry", F.col("fingerprint").alias("src"), F.col("bit").alias("a"))
    two = entries.select("slot", "entry", F.col("fingerprint").alias("dst"), F.col("bit").alias("b"))
    pairs = (one.where("a <> 0").join(two.where("b <> 1").hint("merge"), ["slot", "entry"])
             .where((F.col("a") == 1) & (F.col("b") == 0) | (F.col("a") == -1) & (F.col("src") < F.col("dst")))
             .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance).select("src", "dst"))
    if not some:
        return pairs
    flips = [f"named_struct('flip', {signed(sum(1 << b for b in bits))}L, 'inner', {str(k <= distance // 2).lower()})"
             for k in range((distance + 1) // 2 + 1) for bits in combinations(range(BITS), k)]
    shared = apart.select("fingerprint", F.expr(f"inline(array({', '.join(flips)}))")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"), "inner")
    first = shared.where("inner").groupBy("pattern").agg(F.min("fingerprint").alias("dst"))
    return pairs.union(shared.join(first.hint("merge"), "pattern").where("fingerprint <> dst").select("fingerprint", "dst").distinct())


def as_stars(edges: DataFrame) -> DataFrame:
    """Fewer edges that connect the same: what links to one fingerprint is tied to the smallest of
    it, so a dense group of k needs about k edges instead of all its pairs."""
    pairs = cut_lineage(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    tied = pairs.join(pairs.groupBy("dst").agg(F.min("src").alias("centre")), "dst")
    return tied.select(F.col("centre").alias("src"), F.explode(F.array("src", "dst")).alias("dst")).where("src <> dst").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          distance: int = 4, most_shared: int = 2_000) -> DataFrame:
    """(id, fingerprint, component_id) for every row; ``component_id`` is the smallest id of the
    row's group, its own if it has no near copy. The id may be of any type that has an order.

    Texts without words share fingerprint 0 and are linked like others. Repeated rows fall into
    one group. Null ids get a group too but never name it, unless it has no other id."""
    found = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    first = found.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    edges = cut_lineage(as_stars(as_stars(links(found.select("fingerprint").distinct(), distance, most_shared))))
    linked = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    groups = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(groups.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
