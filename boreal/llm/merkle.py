"""A Merkle manifest of a table: one root for all rows, and for each row the witness that proves it.

Rows are leaves. Within each source, in the order of their ids, every 16 consecutive nodes make a
node of the next level until one is left, the source's subroot; the subroots make the root likewise.
Blocks of three levels, 4096 leaves, grow in separate tasks. Their roots are then appended to the trees above just
as leaves are, so no task sees more than a block, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boreal.session import cut_lineage

from .order import group_key, running_totals

RUN = 16
LEVELS = 3  # of a block
DIGEST = 64  # characters
ABOVE = {"left": "array<string>", "right": "array<string>", "subroot": "string", "root": "string"}


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null field, else its length in UTF-8 bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenTree:
    """A tree of known height to which nodes are appended in order.

    Each node holds its witness from the start: for each level the run of digests that it belongs to
    and its place there. All nodes below a run share its list, so a sibling that completes later
    extends the witnesses of all nodes that wait for it."""

    def __init__(self, height: int):
        self.open: list[tuple[list, list]] = [([], []) for _ in range(height)]
        self.root = ""

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        if level == len(self.open):
            self.root = digest
            return
        run, waiting = self.open[level]
        for w in witnesses:
            w.append((run, len(run)))
        run.append(digest)
        waiting += witnesses
        if len(run) == RUN:
            self.close(level)

    def close(self, level: int) -> None:
        run, waiting = self.open[level]
        self.open[level] = ([], [])
        if run:
            self.append(hashlib.sha256("".join(run).encode()).hexdigest(), waiting, level + 1)


def grow(digests: list[str], total: int, levels: int) -> tuple[str, list[list]]:
    """The root of a block of a level with ``total`` nodes, and its nodes' witnesses. A level of more
    than one block raises each block by all its levels, also a last one with few nodes."""
    height = next(h for h in range(levels + 1) if RUN ** h >= min(total, RUN ** levels))
    tree, witnesses = OpenTree(height), [[] for _ in digests]
    for digest, witness in zip(digests, witnesses):
        tree.append(digest, [witness])
    for level in range(height):
        tree.close(level)
    return tree.root, witnesses


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next level's nodes: one for each block of ``nodes`` (group, before, total, digest)."""
    size = RUN ** levels

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("before")
        total = block["total"][0].as_py()
        root, _ = grow(block["digest"].to_pylist(), total, levels)
        return pa.table({"group": block["group"].slice(0, 1).cast(pa.string()), "before": [block["before"][0].as_py() // size],
                         "total": [-(-total // size)], "digest": [root]})
    return nodes.select("group", "before", "total", "digest", F.floor(F.col("before") / size).alias("block")).groupBy(
        "group", "block").applyInArrow(run, "group string, before long, total long, digest string")


def extend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with witnesses up to the root: those within their block, and then their block's own."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields] + [f"`{n}` {t}" for n, t in ABOVE.items()])

    def run(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("before").drop_columns("block")
        up = {n: parent[n][0].as_py() for n in ABOVE}
        _, witnesses = grow(block["digest"].to_pylist(), block["total"][0].as_py(), levels)
        text = {id(r): "".join(r) for w in witnesses for r, _ in w}
        left = [[text[id(r)][:DIGEST * at] for r, at in w] + up["left"] for w in witnesses]
        right = [[text[id(r)][DIGEST * (at + 1):] for r, at in w] + up["right"] for w in witnesses]
        strings = pa.list_(pa.string())
        for name, column in (("left", pa.array(left, strings)), ("right", pa.array(right, strings)),
                             *[(n, pa.array([up[n]] * len(left), pa.string())) for n in ("subroot", "root")]):
            block = block.append_column(name, column)
        return block
    parents = above.select("group", F.col("before").alias("block"), *ABOVE)
    return nodes.withColumn("block", F.floor(F.col("before") / RUN ** levels)).groupBy("group", "block").cogroup(
        parents.groupBy("group", "block")).applyInArrow(run, schema)


def with_witnesses(nodes: DataFrame, levels: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the columns ``ABOVE``; ``top`` adds them to the last node of each group."""
    steps = [nodes]
    while not steps[-1].where("total > 1").isEmpty():
        steps.append(cut_lineage(block_roots(steps[-1], levels)))
    above = top(steps[-1])
    for step in reversed(steps[:-1]):
        above = extend(step, above, levels)
    return above


def join_subroots(subroots: DataFrame, levels: int) -> DataFrame:
    """The sources' subroots with their witnesses in the tree that joins them."""
    none = F.array().cast("array<string>")
    nodes = cut_lineage(running_totals(subroots.select(F.lit("").alias("group"), F.struct(*subroots.columns).alias("node"), "digest"),
                                       ["node.group"]))
    found = with_witnesses(nodes, levels, lambda root: root.withColumns(
        {"left": none, "right": none, "subroot": F.lit(None).cast("string"), "root": F.col("digest")}))
    return found.select("node.*", "left", "right", F.col("digest").alias("subroot"), "root")


def build_manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", source_col: str = "source",
                   keep: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, left, right, and the small columns ``keep``) for every row.

    ``left`` and ``right`` are the witness: from the leaf's level to the root, the digests before
    and after the row's own node in its run, joined; both are empty where it is alone. Null sources form
    one group, which comes first. Rows with equal ids stand in the order of their digests, null ids
    first, so repeated rows are separate leaves. An empty table gives no rows."""
    row = F.struct(F.col(id_col).alias("id"), *[c.alias(n) for n, c in (keep or {}).items()])
    leaves = docs.select(group_key(F.col(source_col)).alias("group"), row.alias("row"), leaf.alias("digest"))
    nodes = cut_lineage(running_totals(leaves, ["row.id", "digest"]))
    return with_witnesses(nodes, levels, lambda tops: join_subroots(tops, levels)).select(
        F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "left", "right", *[f"row.{n}" for n in keep or {}])


def fold(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf gives with a witness."""
    levels = F.zip_with(left, right, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.aggregate(levels, leaf, lambda x, w: F.sha2(F.concat(w["a"], x, w["b"]), 256))


def verify_received(docs: DataFrame, fields: list[str], received: dict[str, str], id_col: str = "doc_id",
                    source_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """Whether each row, as received, is the one that the manifest of ``docs`` recorded.

    ``fields`` make the leaf; ``received`` names, for fields that may have changed on the way, the
    column with the received value. Returns the id, ``leaf``, ``subroot`` and ``root`` as recorded,
    ``proof_sha256`` of the witness, ``folded_root`` of the received row, and ``verified``."""
    found = build_manifest(docs, leaf_digest([F.col(f) for f in fields]), id_col, source_col,
                           {"received_leaf": leaf_digest([F.col(received.get(f, f)) for f in fields])}, levels)
    proof = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return found.select(id_col, "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                        fold(F.col("received_leaf"), F.col("left"), F.col("right")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
