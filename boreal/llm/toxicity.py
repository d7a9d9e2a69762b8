"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Features are terms whose presence goes with the toxic label in the labelled documents: lower-case
words, and their first five characters, so that an inflected form counts like its stem. Labelled
documents get a grade: 0 if not toxic, 1 if toxic, 2 if toxic with at least the median number of
such terms. The model is P(grade >= k) = logistic(w.x - threshold k): all thresholds share the
weights, and they are ordered. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreal.session import cut_lineage

from .texts import in_share, map_texts, read_table

WORD = regex.compile(r"\w+")
STEM = 5
GRADES = 3
MAX_LABELLED = 20_000
MIN_TOXIC = 3
MIN_Z = 8.0
MAX_TERMS = 5_000


def find_terms(words: list[str], known: dict[str, int] | None = None) -> list[str]:
    """The distinct terms among ``words``: each word, and its stem marked by a tilde."""
    terms = {w for w in words if len(w) <= 40}
    terms |= {w[:STEM] + "~" for w in terms if len(w) > STEM}
    return [t for t in terms if t in known] if known is not None else list(terms)


def features(text: str, vocabulary: dict[str, int]) -> dict[int, float]:
    """log(1 + count) by term index; empty for most documents."""
    counts: dict[int, int] = {}
    words = WORD.findall(text.lower())
    for w in set(words):
        hits = [vocabulary[t] for t in (w, w[:STEM] + "~") if t in vocabulary]
        if hits:
            n = words.count(w)
            for t in hits:
                counts[t] = counts.get(t, 0) + n
    return {t: float(np.log1p(n)) for t, n in counts.items()}


def select_terms(labelled: DataFrame) -> list[str]:
    """Terms in at least ``MIN_TOXIC`` toxic rows, however many others there are, whose rows are
    toxic significantly more often than chance; the ``MAX_TERMS`` strongest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts: dict[str, list[int]] = {}
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for t in find_terms(WORD.findall((text or "").lower())):
                    n = counts.setdefault(t, [0, 0])
                    n[0] += 1
                    n[1] += toxic
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([n[0] for n in counts.values()], pa.int64()),
                 pa.array([n[1] for n in counts.values()], pa.int64())], names=["term", "n", "toxic"])
    total, bad = labelled.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return []
    share = bad / total
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return [r["term"] for r in labelled.select("toxic", "text").mapInArrow(run, "term string, n long, toxic long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= MIN_TOXIC).where(z >= F.least(F.lit(MIN_Z), 0.9 * F.sqrt(F.col("n"))))
            .orderBy(z.desc(), "term").limit(MAX_TERMS).collect()]


class Sparse:
    """A matrix by its entries' rows, columns and values, as most rows hold few terms."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.cols, self.values, self.shape = rows, cols, values, shape

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * w[self.cols], self.shape[0])

    def transposed_times(self, g: np.ndarray) -> np.ndarray:
        return np.bincount(self.cols, self.values * g[self.rows], self.shape[1])


def fit_cumulative_link(x: Sparse, grade: np.ndarray, steps: int = 600, rate: float = 0.5,
                        ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ordered thresholds) that maximise the likelihood of ``grade``, by gradient steps
    with per-weight scaling. Thresholds are a first value and positive steps, so they stay ordered."""
    n, d = x.shape
    theta = np.zeros(d + GRADES - 1)
    scale = np.full(theta.shape, 1e-8)
    for _ in range(steps):
        w, cuts = theta[:d], np.cumsum([theta[d], *np.exp(theta[d + 1:])])
        above = 1 / (1 + np.exp(-np.clip(x.times(w)[:, None] - cuts, -30, 30)))  # P(grade >= k + 1)
        full = np.column_stack([np.ones(n), above, np.zeros(n)])
        row = np.arange(n)
        p = np.maximum(full[row, grade] - full[row, grade + 1], 1e-12)
        slope = full * (1 - full)
        up, down = slope[row, grade] / p, slope[row, grade + 1] / p
        g_cuts = np.array([(-up[grade == k + 1].sum() + down[grade == k].sum()) / n for k in range(GRADES - 1)])
        g = np.concatenate([x.transposed_times(up - down) / n - ridge * w,
                            [g_cuts.sum()], [g_cuts[k:].sum() * np.exp(theta[d + k]) for k in range(1, GRADES - 1)]])
        scale = 0.95 * scale + 0.05 * g * g
        theta = theta + rate * 0.1 * g / np.sqrt(scale + 1e-10)
    return theta[:d], np.cumsum([theta[d], *np.exp(theta[d + 1:])])


def verdict_limit(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score above which calling a labelled row toxic makes the fewest mistakes."""
    order = np.argsort(score, kind="stable")
    s, t = score[order], toxic[order]
    mistakes = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum((1 - t)[::-1])[::-1], [0]])
    mistakes = np.where(np.concatenate([[True], s[1:] > s[:-1], [True]]), mistakes, len(t) + 1)
    at = int(mistakes.argmin())
    return float((s[max(0, at - 1)] + s[min(at, len(s) - 1)]) / 2)


class ToxicityModel:
    """The terms, weights, thresholds and verdict limit learned from labelled documents.

    ``labels`` has the id column and ``toxic`` (0 or 1) for some rows of ``docs``, of which about
    ``max_labelled`` are learned from. Rows with a null take no part. Without labels of both kinds
    nothing can be learned: every severity is 0 and no text is toxic."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_labelled: int = MAX_LABELLED):
        known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
        share = min(1.0, max_labelled / max(1, known.count()))
        known = cut_lineage(known.where(in_share(F.xxhash64("id", F.lit("train")), share)))
        if known.count() <= 2 * max_labelled:  # then the texts need not be shuffled to meet their labels
            known = F.broadcast(known)
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")
        rows = cut_lineage(rows.dropDuplicates().select("toxic", "text"))
        vocabulary = {t: i for i, t in enumerate(select_terms(rows))}
        self.vocabulary, self.weights = vocabulary, np.zeros(len(vocabulary))
        self.cuts, self.limit = np.full(GRADES - 1, np.inf), np.inf
        if not vocabulary:
            return

        def sparse():
            def packed(text: str) -> tuple[bytes, bytes]:
                f = features(text, vocabulary)
                return np.array(list(f), "<i4").tobytes(), np.array(list(f.values()), "<f8").tobytes()
            return packed
        found = map_texts(rows, "toxic", "text", sparse, {"terms": "binary", "values": "binary"}).toArrow().to_pydict()
        toxic = np.array(found["toxic"])
        x = Sparse(np.repeat(np.arange(len(toxic)), [len(t) // 4 for t in found["terms"]]), np.frombuffer(b"".join(found["terms"]), "<i4"),
                   np.frombuffer(b"".join(found["values"]), "<f8"), (len(toxic), len(vocabulary)))
        strength = x.times(np.ones(len(vocabulary)))
        grade = np.where(toxic == 0, 0, np.where(strength >= np.median(strength[toxic == 1]), 2, 1))
        self.weights, self.cuts = fit_cumulative_link(x, grade)
        self.limit = verdict_limit(x.times(self.weights), toxic)

    def grades(self, text: str) -> tuple[float, bool]:
        if not self.vocabulary:
            return 0.0, False
        score = float(sum(self.weights[t] * v for t, v in features(text, self.vocabulary).items()))
        return float((1 / (1 + np.exp(np.minimum(self.cuts - score, 700)))).sum()), score > self.limit


def grade_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, severity, toxic) for every row of ``docs``: the expected grade from 0 to 2, and the
    verdict, from a limit on w.x that makes the fewest mistakes on the labelled rows. A null text
    counts as empty. The id column may be a struct of all columns, to keep whole rows."""
    return map_texts(docs, id_col, text_col, lambda: model.grades, {"severity": "double", "toxic": "boolean"})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade and verdict of every document, learned from the table of labels."""
    docs = read_table(spark, folder, "documents")
    return grade_toxicity(docs, ToxicityModel(docs, read_table(spark, folder, "labels")))
