"""The Merkle manifest against a tree built whole, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from boreal.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(level, proofs):
    """The root of a list of (digest, leaf numbers below it), adding siblings to ``proofs``."""
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 16):
            run = level[i:i + 16]
            for k, (_, below) in enumerate(run):
                for n in below:
                    proofs[n].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest(*[d for d, _ in run]), [n for _, below in run for n in below]))
        level = above
    return level[0]


def whole_tree(rows):
    """(root, subroot by row, proof by row) of rows (doc_id, source, text)."""
    proofs, subroot, tops = [[] for _ in rows], {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((n for n, r in enumerate(rows) if r[1] == source), key=lambda n: (rows[n][0] is not None, rows[n][0] or 0, leaf(rows[n])))
        top = climb([(leaf(rows[n]), [n]) for n in mine], proofs)
        subroot |= {n: top[0] for n in mine}
        tops.append(top)
    return climb(tops, proofs)[0], subroot, proofs


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_equals_a_tree_built_whole(spark, levels):
    # few levels make small blocks, so that small sources have several
    rows = [(i, "hot", f"text {i}") for i in range(600)] + [(1000 + i, f"s{i}", "é😀") for i in range(20)]
    rows += [(2000, None, None), (2001, "", ""), (None, "s1", "x"), (7, "s1", "same"), (7, "s1", "same"), (8, "s2", "y" * 100_000)]
    rows += [(3000 + i, "seventeen", "z") for i in range(17)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, digest string")
    received = docs.withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = merkle.verify_received(received, FIELDS, {"text": "arrived"}, levels=levels).collect()
    root, subroot, proofs = whole_tree(rows)
    want = []
    for n, r in enumerate(rows):
        sent = leaf(r)
        folded = leaf((r[0], r[1], r[2].upper())) if r[0] is not None and r[0] % 3 == 0 and r[2] is not None else sent
        for a, b in proofs[n]:
            folded = digest(a, folded, b)
        want.append((str(r[0]), sent, subroot[n], root, digest(*[a + b for a, b in proofs[n]]), folded, folded == root))
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)


def test_an_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.verify_received(docs, FIELDS, {}).collect() == []
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    row = merkle.verify_received(one, FIELDS, {}).first()
    assert row["leaf"] == row["root"] == leaf((1, None, None)) and row["proof_sha256"] == digest("") and row["verified"]
