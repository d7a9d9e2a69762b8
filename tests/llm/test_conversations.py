"""The repair of conversations against all possible edits. The chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from boreal.llm import conversations as C

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, repaired roles) by searching edits in the order of cost, then letters; ``rows`` are (initial, fault)."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        tail = out[-1:]  # what may follow depends on the last role, as all kept so far is sound
        if (at, tail) in seen:
            continue
        seen.add((at, tail))
        if at == len(rows) and SOUND.fullmatch(out):
            return cost, audit, out
        turn = {"": "u", "s": "u", "u": "a", "a": "u"}[tail]
        heapq.heappush(queue, (cost + 3, audit + "I", at, out + turn))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if fault < 2:
                if role == turn or (role == "s" and not out):
                    heapq.heappush(queue, (cost + 3 * fault, audit + "K", at + 1, out + role))
                heapq.heappush(queue, (cost + 3 + 3 * fault, audit + "R", at + 1, out + turn))


def letters(rows):
    return "".join(chr(65 + 4 * "sua?".index(role) + fault) for role, fault in rows)


def test_edits_are_the_cheapest_and_the_least_in_letters():
    draw = random.Random(1)
    for _ in range(3000):
        rows = []
        while len(rows) < draw.randint(0, 14):
            rows += [(draw.choice("suuaaa?"), draw.choice([0, 0, 0, 1, 2, 3]))] * draw.choice([1, 1, 1, 2, 5])
        cost, audit, out = cheapest(rows)
        assert C.cheapest_edits(letters(rows)) == (cost, audit), rows
        assert len(list(C.repair_steps(letters(rows), audit))) == len(out)


def test_very_long_runs_take_few_steps():
    n = 3_000_001
    cost, audit = C.cheapest_edits(letters([("u", 0)]) * n)
    assert (cost, len(audit)) == (3 * (n // 2 + 1), n + 1) and set(audit) <= set("IKR")
    assert C.cheapest_edits(letters([("u", 0), ("a", 0)]) * 50_000) == (0, "K" * 100_000)


def report(rows):
    """The report of one conversation, row by row."""
    rows = sorted(((t, r or " ", x or " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = 2 if not bare else 3 if (role, text) in seen else 1 if bare[-1] not in ".!?" else 0
        seen.add((role, text))
        marked.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
        if fault:
            counts[["", "truncated", "blank", "duplicate"][fault]] += 1
    cost, audit, out = cheapest(marked)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    lines, at, place = [], 0, 0
    for edit in audit:
        if edit != "D":
            name = {"s": rows[at][1] if edit == "K" else "", "u": "user", "a": "assistant"}[out[place]]
            lines.append(f"{name}:{'' if edit == 'I' else rows[at][2]}")
            place += 1
        at += edit != "I"
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [3, 4096])
def test_report_equals_row_by_row_work(spark, monkeypatch, chunk):
    monkeypatch.setattr(C, "CHUNK", chunk)
    draw = random.Random(2)
    talks = {i: [(t, draw.choice(["system", "user", "assistant", "user", "assistant", None]),
                  draw.choice([None, "", " \n", "Yes.", "No", f"Tell me {t}.", f"é😀 {t}?\v "]))
                 for t in sorted(draw.sample(range(20), draw.randint(1, 9)))] for i in range(60)}
    talks[60] = [(i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(500)]
    talks[61] = [(None, "user", "No turn."), (None, "assistant", "None."), (3, "user", "long " * 50_000)]
    talks[62] = [(1, "user", "Hi."), (1, "user", "Hi."), (1, "user", "Hi."), (2, "tool", "x.")]
    rows = [(i, *r, "clash") for i, talk in talks.items() for r in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    names = spark.createDataFrame([(i,) for i in [*talks, 99]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in C.repair_report(table, names).collect()}
    assert found == {i: report(talk) for i, talk in talks.items()} | {99: report([])}


def test_empty_tables_and_missing_ids(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_report(table, table).collect() == []
    lost = spark.createDataFrame([(None, 1, "user", "Hi.")], table.schema)
    assert C.repair_report(lost, lost).first()["audit"] == "KI"
    assert C.Repair(lost).turns.orderBy("place").select("role", "text").collect() == [("user", "Hi."), ("assistant", "")]
