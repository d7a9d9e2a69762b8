"""The text operators against brute force on small rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from boreal.llm import (byte_bpe, language_id, language_model, nearest, packing, personal_data, piece_counts, quality, simhash,
                        texts, toxicity)

ODD = [None, "", " \n\t", "a", "é😀 x", "word " * 3000, "9" * 5000, "same text here now", "same text here now"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "fingerprint": F.lit("x"), "id": F.lit(1)})


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_byte_bpe_equals_merging_by_rank():
    bpe = byte_bpe.ByteBpe(byte_bpe.parse_ranks(read("byte_bpe_50k.tiktoken")))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    draw = random.Random(1)
    for text in ["".join(draw.choices("ab \n'sdéЖ中😀01.,aaetoin", k=draw.randint(0, 40))) for _ in range(2000)] + ["a" * 9999]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_piece_counts_equal_greedy_matching():
    entries = {"▁", "▁ab", "a", "b", "ab", "abca", "bcd", "d", "▁abcx"}
    draw = random.Random(2)

    def greedy(s):
        n = 0
        while s:
            k = next((k for k in range(len(s), 0, -1) if s[:k] in entries), 0)
            n, s = (n + 1, s[k:]) if k else (n + len(s[0].encode()), s[1:])
        return n
    counter = piece_counts.PieceCounter(entries)
    for word in ["▁" + "".join(draw.choices("abcdxé", k=draw.randint(0, 12))) for _ in range(3000)]:
        assert counter.count(word) == greedy(word), word


@pytest.mark.parametrize("most_shared", [2000, 1])
@pytest.mark.parametrize("distance", [3, 4])
def test_simhash_links_equal_all_pairs(spark, most_shared, distance):
    draw = random.Random(3)
    prints = {draw.getrandbits(63) for _ in range(20)}
    prints |= {p ^ sum(1 << b for b in draw.sample(range(63), draw.randint(1, 5))) for p in prints for _ in range(3)}
    group = {p: p for p in prints}

    def top(p):
        return p if group[p] == p else top(group[p])
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                group[max(top(a), top(b))] = min(top(a), top(b))
    found = {p: p for p in prints}

    def root(p):
        return p if found[p] == p else root(found[p])
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for a, b in simhash.as_stars(simhash.links(df, distance, most_shared)).collect():
        found[max(root(a), root(b))] = min(root(a), root(b))
    assert {p: root(p) for p in prints} == {p: top(p) for p in prints}


def test_simhash_index_is_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    assert "REPARTITION_BY_NUM" in plan  # the few rows it is made from are spread over all tasks


def test_packing_fills_gapless_sequences(odd):
    rows = packing.pack_documents(odd, read("word_bpe_49k.json")).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all() and rows.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE
    assert (rows["piece"] == 0).sum() == len(ODD)
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // packing.SEQUENCE)


def test_odd_rows_get_defined_results(spark, odd):
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd).collect()}
    assert {(7, 7), (8, 7), (1, 1), (2, 1)} <= groups
    measured = {r["doc_id"]: r["quality"] for r in quality.measure_quality(odd).collect()}
    assert len(measured) == len(ODD) and measured[5]["n_repeat_words"] == 3000 and not measured[None]["kept"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    graded = toxicity.grade_toxicity(odd, toxicity.ToxicityModel(odd, labels)).collect()
    assert len(graded) == len(ODD) and not any(r["toxic"] for r in graded)
    named = odd.select(F.col("doc_id").alias("id"), "lang", "text")
    langs = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(odd, named).collect()}
    assert langs[None] == langs[1] == langs[6] == "und" and langs[5] == "en"
    assert personal_data.redact_documents(odd).count() == len(ODD)


def test_nearest_vectors_skip_unusable_ones(spark):
    turn = [i + 0.013 * i * i for i in range(40)]  # no two pairs at the same angle
    rows = [(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turn)] + [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, k=5).collect()
    for q in (0, 20):
        best = sorted((-np.dot(rows[q][1], v), i) for i, v in rows[:40] if i != q)[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in best]


def test_common_pairs_in_an_unknown_order_score_below_known_text(spark):
    texts = ["old dogs bark"] * 10 + ["small dogs sleep"] * 10 + ["old dogs sleep"]
    found = language_model.score_corpus(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    score = {r["doc_id"]: r["log_score"] for r in found.collect()}
    assert score[0] == pytest.approx(np.log(10 / 62 * 9 / 10))
    assert score[20] == pytest.approx(np.log(10 / 62 * 0.4 * 10 / 20))


def test_word_groups_that_occur_once_are_not_sent_whole(spark):
    draw = random.Random(7)  # made-up words, nearly all groups of which occur once
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(100)) for _ in range(1000)]
    stored = language_model.blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    sent = language_model.recurring_ngrams(stored, 100_000).where("n = 3").collect()
    assert sum(len(language_model.unpacked(r["sent"], "?")) for r in sent) > 97_000
    assert sum(len(r["ngrams"]) for r in sent) < 2 * 98_000  # 6 bytes each when all are sent


def test_every_word_scores_by_its_longest_known_context(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefghij", k=draw.randrange(12))) for _ in range(200)]
    docs = [t.split() for t in texts]
    seen = Counter(tuple(d[i:i + n]) for d in docs for n in (1, 2, 3) for i in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def score(d, i):
        for n in range(min(3, i + 1), 0, -1):
            others, context = seen[tuple(d[i - n + 1:i + 1])] - 1, seen[tuple(d[i - n + 1:i])] - 1 if n > 1 else total - 1
            if others or n == 1:
                return np.log(max(others, 0.4) / max(context, 1)) + (min(3, i + 1) - n) * np.log(0.4)

    found = language_model.score_corpus(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    assert {r["doc_id"]: r["log_score"] for r in found.collect()} == pytest.approx(
        {i: sum(score(d, j) for j in range(len(d))) for i, d in enumerate(docs)})


def test_insults_are_learned_from_few_toxic_labels(spark):
    # Made-up rows: 15 of 3,000 are toxic, and each insult is in 5 of them.
    insults = ["blorpface", "snurgle", "wazzock"]
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["you", "are", "a", "kind", "reader", "of", "books"], k=8)) for _ in range(3000)]
    rows = [(i, f"{t} {insults[i % 3]}" if i < 15 else t, int(i < 15)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(docs.drop("toxic"), docs.drop("text"))
    assert all(model.grades(f"you are a {w}")[1] for w in insults)
    assert not any(model.grades(t)[1] for t in texts)


class EverySpan:
    """Selects every candidate for a secret."""
    limits = {"secret": 0.0}

    def selects(self, limit, m):
        return F.lit(True)


def test_secrets_around_card_digits_are_redacted_whole(spark):
    # A made-up key that holds a test card number.
    key = "c0ffeeab" + "4111111111111111" + "deadbeefdeadbeef"
    docs = spark.createDataFrame([(f"key {key} end",), ("mail some.long.name_of_somebody@example.org end",)], "text string")
    spans = personal_data.find_spans(F.col("text"), EverySpan())
    found = docs.select(personal_data.redact(F.col("text"), F.concat(spans["base"], spans["added"])), F.size(spans["added"])).collect()
    assert [tuple(r) for r in found] == [("key <SECRET> end", 1), ("mail <EMAIL> end", 0)]


def test_short_passwords_are_redacted(spark):
    # Made-up passwords and settings.
    draw = random.Random(5)
    signs = "abcdefghkmnpqrstXYZ23456789!$%#?"
    texts = [f'password = "{"".join(draw.choices(signs, k=9))}7!" and colour = "{"".join(draw.choices("aeioulnrst", k=7))}"' for _ in range(300)]
    texts += ['password = "Tr0ub4dor!3" and colour = "yellow"', '{"password": "Tr0ub4dor!3", "colour": "yellow"}']
    found = personal_data.redact_documents(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert not any("Tr0ub4dor" in r["text"] for r in found)
    assert all("colour" in r["text"] for r in found) and all("yellow" in r["text"] for r in found[-2:])


@pytest.mark.parametrize("n, longest", [(15, 1), (1500, 100)])
def test_every_query_gets_k_neighbours_or_all(spark, n, longest):
    v = np.random.default_rng(6).standard_normal((n, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[1] *= longest
    docs = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = nearest.nearest(docs, lambda i: i % 5 == 0).groupBy("query_id").agg(F.count_distinct("vec_id"), F.max("rank")).collect()
    most = min(20, n - 1)
    assert sorted(tuple(r) for r in found) == [(i, most, most) for i in range(0, n, 5)]


def test_small_shares_still_choose_rows(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("h"))
    assert 60 < hashes.where(texts.in_share(F.col("h"), 5e-4)).count() < 140
    # 20,000 of 50 billion: one hash in 2.5 million
    limit = int(2 ** 64 * 4e-7) - 2 ** 63
    edge = spark.createDataFrame([(-2 ** 63,), (limit - 10 ** 9,), (limit + 10 ** 9,), (2 ** 63 - 1,)], "h long")
    assert [r[0] for r in edge.select(texts.in_share(F.col("h"), 4e-7)).collect()] == [True, True, False, False]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [quality.measure_quality(docs), personal_data.redact_documents(docs), simhash.near_duplicate_groups(docs),
               toxicity.grade_toxicity(docs, toxicity.ToxicityModel(docs, labels)), packing.pack_documents(docs, read("word_bpe_49k.json")),
               language_model.score_corpus(docs), nearest.nearest(vectors, lambda i: i % 20 == 0),
               language_id.predict_languages(docs, docs.withColumnRenamed("doc_id", "id"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_without_languages_follows_the_base_rules(spark):
    docs = spark.createDataFrame([(1, "many different words stand in this line so that it is long enough", None), (2, "short", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["quality"]["kept"] for r in quality.measure_quality(docs).collect()} == {1: True, 2: False}


def test_texts_with_thousands_of_spans_are_redacted(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@example.org and" for i in range(8000))
    docs = spark.createDataFrame([(text,)], "text string")
    assert personal_data.redact_documents(docs).first()[0] == " ".join(["<EMAIL> and"] * 8000)


def test_the_trees_learn_from_every_text_once(spark, monkeypatch):
    learned, fit = [], personal_data.cut_lineage
    monkeypatch.setattr(personal_data, "cut_lineage", lambda df: learned.append(fit(df)) or learned[-1])
    # made-up keys, each text twice
    docs = spark.range(0, 50_000).select(F.concat(F.lit("token = abcdefghij0123456789"), (F.col("id") % 25_000).cast("string")).alias("text"))
    personal_data.SpanModel(docs, "text")
    assert learned[0].where("kind = 'secret'").count() == 25_000
