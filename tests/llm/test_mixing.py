"""The mix of sources, on small rows made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from boreal.llm import mixing

SCHEMA = "doc_id long, source string, text string, size int"


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight; fix the sources above their limit, and share the rest again."""
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), itertools.cycle(weights)))
    left, fixed = share * sum(sizes.values()), {}
    while True:
        rest = {s: left * w / sum(w for s, w in weight.items() if s not in fixed) for s, w in weight.items() if s not in fixed}
        over = [s for s in rest if rest[s] > most * sizes[s]]
        if not over:
            return fixed | rest
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def rows():
    made = [(i, "hot", "word " * (i % 40)) for i in range(400)]
    made += [(1000 + i, f"s{i % 7}", "a\tb c\n d " * (i % 9)) for i in range(150)]
    made += [(2000, None, "one  two"), (2001, "", "x " * 5000), (2002, "empty", None), (2003, "empty", " \n"), (None, "s1", "no id"),
             (5, "s2", "same row"), (5, "s2", "same row"), (2004, "é", "late"), (2005, "😀", "later")]
    return [(*r, -1) for r in made]


def test_each_source_gives_its_target(spark):
    queued = mixing.queue_documents(spark.createDataFrame(rows(), SCHEMA))
    mix = mixing.serve(queued)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    found = queued.join(taken, "row", "left").fillna(0).collect()
    assert len(found) == len(rows())
    sizes = {}
    for _, source, text, _ in rows():
        words = len([w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w])
        sizes[source] = sizes.get(source, 0) + words
    want = targets(sizes)
    for source, size in sizes.items():
        key = ">" if source is None else "=" + source
        mine = [r for r in found if r["group"] == key]
        assert {r["total"] for r in mine} == {size} and mine[0]["target"] == pytest.approx(want[source])
        assert sum(r["taken"] for r in mine) == pytest.approx(want[source], abs=1)
        assert all(r["taken"] <= 2 * r["size"] for r in mine)
    ordered = sorted(mix.collect(), key=lambda r: r["before"])
    assert [r["finish"] for r in ordered] == sorted(r["finish"] for r in ordered)
    assert all(a["before"] + a["words"] == b["before"] for a, b in zip(ordered, ordered[1:]))


def test_a_prefix_of_the_mix_holds_all_sources_in_proportion(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10, 0) for i in range(2000)], SCHEMA)
    queued = mixing.queue_documents(docs, weights=(3, 1), share=1.0)
    cut = mixing.serve(queued, budget=4000).join(queued, "row").groupBy("group").agg(F.sum("words")).collect()
    assert {r[0]: r[1] for r in cut} == pytest.approx({"=a": 3000, "=b": 1000}, abs=10)


def test_reruns_agree_and_an_empty_table_gives_an_empty_mix(spark):
    def run(made, parts):
        q = mixing.queue_documents(spark.createDataFrame(made, SCHEMA).repartition(parts))
        return sorted(map(str, q.join(mixing.serve(q), "row").select("id", "pass", "finish", "words").collect()))
    assert run(rows(), 3) == run(rows()[::-1], 7)
    assert run([], 1) == []
