"""Repairs the structure of conversations: an optional system turn, then user and assistant in turns.

Each row of a conversation becomes a symbol for its role and fault, and equal consecutive symbols one
run. The cheapest edits follow from costs still to come, a number for each state of the repaired
conversation, carried from the end to the start. A row changes them by a min-plus product with its
symbol's 4 x 4 matrix, so a run of any length takes the few powers of two that make up its length; the
powers are kept for all conversations. From the start, each power is then unrolled into its edits,
halves first, and what was unrolled once is kept too.

A conversation's symbols take a byte a row, as its audit does. Texts are only hashed and dealt by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boreal.session import cut_lineage

from .order import group_key, running_totals

WHITE = r"\x20\x09-\x0D"
FAULTS = ("sound", "truncated", "blank", "duplicate")
ROLES = "sua"  # initials of system, user and assistant; any other role comes after them
CHUNK = 4096  # rows whose symbols are joined first
NEVER = float("inf")
# States: nothing kept yet, or the role kept last.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = (USER, USER, ASSISTANT, USER)  # the state after an inserted or changed turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
INSERT = REROLE = MEND = 3
DELETE = 4
AT_END = (0, 2 * INSERT, INSERT, 0)  # a system turn needs two more turns, a user turn one


def symbol(role: Column, fault: Column) -> Column:
    """A letter for a row's role and fault."""
    place = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    role_no = F.when((F.length(role) > 0) & (place > 0), place - 1).otherwise(len(ROLES))
    return F.char(F.lit(ord("A")) + role_no * len(FAULTS) + fault)


def meaning(letter: str) -> tuple[str, str]:
    role, fault = divmod(ord(letter) - ord("A"), len(FAULTS))
    return (ROLES + "?")[role], FAULTS[fault]


@lru_cache(None)
def edits(letter: str) -> tuple[tuple[str, int, tuple], ...]:
    """The ways to treat a row, in the order of their letters: (letter, cost, next state by state)."""
    role, fault = meaning(letter)
    delete = ("D", DELETE, (START, SYSTEM, USER, ASSISTANT))
    if fault in ("blank", "duplicate"):
        return (delete,)
    more = MEND if fault == "truncated" else 0
    return delete, ("K", more, tuple(KEPT.get(role, {}).get(s) for s in range(4))), ("R", REROLE + more, NEXT)


@lru_cache(None)
def power(letter: str, k: int) -> tuple[tuple[float, ...], ...]:
    """The least costs from state to state over 2^k rows of a symbol, inserted turns included."""
    if k:
        half = power(letter, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    cost = [[min([c for _, c, to in edits(letter) if to[i] == j], default=NEVER) for j in range(4)] for i in range(4)]
    for _ in range(3):  # turns inserted before the row
        cost = [[min(cost[i][j], INSERT + cost[NEXT[i]][j]) for j in range(4)] for i in range(4)]
    return tuple(map(tuple, cost))


def before_rows(letter: str, k: int, after: tuple) -> tuple:
    """Costs to come before 2^k rows of a symbol, from those after them."""
    return tuple(min(step + rest for step, rest in zip(row, after)) for row in power(letter, k))


@lru_cache(100_000)
def unroll(letter: str, k: int, state: int, after: tuple) -> tuple[str, int]:
    """(edits, next state) of 2^k rows: of the cheapest the least in letters. ``after`` are the costs
    to come less the smallest of them, so that equal stretches meet in the cache."""
    if k:
        first, state = unroll(letter, k - 1, state, relative(before_rows(letter, k - 1, after)))
        second, state = unroll(letter, k - 1, state, after)
        return first + second, state
    done = ""
    while True:
        need = before_rows(letter, 0, after)[state]
        ways = {name: to[state] for name, cost, to in edits(letter) if to[state] is not None and cost + after[to[state]] == need}
        if "D" in ways:
            return done + "D", ways["D"]
        if INSERT + before_rows(letter, 0, after)[NEXT[state]] == need:
            done, state = done + "I", NEXT[state]
            continue
        name = min(ways)
        return done + name, ways[name]


def relative(costs: tuple) -> tuple:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """(cost, letters of the edits) that give the conversation its structure: D deletes a row, I inserts
    a turn, K keeps a row and R changes its role."""
    blocks = [(letter, k) for letter, run in groupby(symbols) for n in [len(list(run))]
              for k in reversed(range(n.bit_length())) if n >> k & 1]
    costs = [AT_END]
    for letter, k in reversed(blocks):
        costs.append(before_rows(letter, k, costs[-1]))
    total, state, audit = costs.pop()[START], START, []
    for letter, k in blocks:
        done, state = unroll(letter, k, state, relative(costs.pop()))
        audit.append(done)
    return total, "".join(audit) + "I" * (AT_END[state] // INSERT)


def count_illegal(symbols: str) -> int:
    """Neighbours that can't follow each other."""
    roles = symbols.translate({ord(x): meaning(x)[0] for x in set(symbols)})
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def repair_steps(symbols: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation its row's place in the old one, or None if it is
    new, and its role, or None if it keeps it."""
    at, state = 0, START
    for edit in audit:
        if edit == "K":
            state = KEPT[meaning(symbols[at])[0]][state]
            yield at, None
        elif edit != "D":
            state = NEXT[state]
            yield (at if edit == "R" else None), NAMES[state]
        at += edit != "I"


class Repair:
    """The repair of a table of conversations.

    ``audits`` has a row per conversation: ``group`` (its key), the counts of ``blank``, ``duplicate``
    and ``truncated`` rows and of ``illegal`` neighbours, the ``cost`` and the ``audit`` of its edits.
    ``turns`` has the repaired conversations: group, place, role and text.

    Rows are taken by turn, nulls first; rows of the same turn by role and a hash of the text. A null role
    or text reads as one space. A row counts for its first fault: no visible character; a role and text
    seen earlier in the conversation; a last visible character other than a full stop, exclamation or
    question mark. Null ids form one conversation."""

    def __init__(self, rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text"):
        role, text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col)]
        own = [group_key(F.col(conv_col)).alias("group"), role.alias("role"),
               F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("print")]
        fault = F.when(~text.rlike(f"[^{WHITE}]"), 2).when(~text.rlike(rf"[.!?][{WHITE}]*\z"), 1).otherwise(0)
        lines = cut_lineage(running_totals(rows.select(*own, F.col(turn_col).alias("turn"), fault.alias("fault")), ["turn", "role", "print"]))
        self.gaps = lines.groupBy("group").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
        first = lines.groupBy("group", "print").agg(F.min("before").alias("first"))
        marked = lines.join(first, ["group", "print"]).withColumn(
            "fault", F.when((F.col("fault") != 2) & (F.col("before") > F.col("first")), 3).otherwise(F.col("fault")))
        self.audits = cut_lineage(joined(joined(marked.select(
            "group", F.floor(F.col("before") / CHUNK).alias("chunk"), F.col("before").alias("at"), symbol(F.col("role"), F.col("fault")).alias("symbols")),
            "group", "chunk").withColumnRenamed("chunk", "at"), "group").mapInArrow(
            audit_batches, "group string, symbols string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))
        steps = self.audits.mapInArrow(step_batches, "group string, place long, before long, new_role string")
        kept = steps.where("before is not null").join(lines.select("group", "before", "print"), ["group", "before"])
        # equal rows share a text, and at most one of them is kept
        turns = rows.select(*own, text.alias("text")).join(kept, ["group", "print"]).dropDuplicates(["group", "print"])
        self.turns = turns.select("group", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
            steps.where("before is null").select("group", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def joined(rows: DataFrame, *keys: str) -> DataFrame:
    """The symbols of each group, joined in their order."""
    parts = F.sort_array(F.collect_list(F.struct("at", "symbols")))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda p: p["symbols"]), "").alias("symbols"))


def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    faulty = {f: [chr(ord("A") + r * len(FAULTS) + FAULTS.index(f)) for r in range(len(ROLES) + 1)] for f in FAULTS[1:]}
    for batch in batches:
        symbols = batch["symbols"].to_pylist()
        found = [cheapest_edits(s) for s in symbols]
        counts = [pa.array([sum(map(s.count, faulty[f])) for s in symbols], pa.int64()) for f in ("blank", "duplicate", "truncated")]
        yield pa.RecordBatch.from_arrays(
            [batch["group"], batch["symbols"], *counts, pa.array(map(count_illegal, symbols), pa.int64()),
             pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
            names=["group", "symbols", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["group", "place", "before", "new_role"])
    rows = []
    for batch in batches:
        for group, symbols, audit in zip(*(batch[c].to_pylist() for c in ("group", "symbols", "audit"))):
            for place, step in enumerate(repair_steps(symbols, audit)):
                rows.append((group, place, *step))
                if len(rows) == 10_000:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A SHA-256 for each group of sorted rows, fed row by row, so that no conversation is held whole."""
    group, state = None, None
    for batch in batches:
        done = []
        for key, line in zip(batch["group"].to_pylist(), batch["line"].to_pylist()):
            if key == group:
                state.update(b"\n")
            else:
                if group is not None:
                    done.append((group, state.hexdigest()))
                group, state = key, hashlib.sha256()
            state.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["group", "repaired_sha256"])
    if group is not None:
        yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([state.hexdigest()])], names=["group", "repaired_sha256"])


def repair_report(rows: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the repair of ``rows`` found and did, for each id in ``conversations``.

    ``gaps`` counts the turn numbers missing between the first and last, and ``repaired_sha256`` is of the
    lines ``role:text`` of the repaired conversation. A conversation without rows has zeros and empty texts."""
    repair = Repair(rows, conv_col)
    lines = repair.turns.select("group", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("group").sortWithinPartitions("group", "place").select("group", "line").mapInArrow(
        hash_batches, "group string, repaired_sha256 string")
    named = conversations.select(conv_col).distinct().withColumn("group", group_key(F.col(conv_col)))
    found = named.join(repair.gaps, "group", "left").join(repair.audits, "group", "left").join(digests, "group", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(conv_col, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
