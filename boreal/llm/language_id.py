"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``order`` bytes with the counts of the bytes
that followed them in training words. A byte's probability comes from the longest context in
which it was seen; each longer known context where it was not adds an escape probability, which
is its number of distinct followers over followers plus distinct followers. Counts are frozen
after training, so a text's code length in bits is exact and independent of what was scored
before. The language with the shortest code wins.

Contexts start anew at white space: the white space before a word is its first context byte, and
the one after it is coded as its end. A word therefore has one code length per language wherever
it stands, and a text's code length is the sum over its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import Memo, in_share, map_texts, read_table

ORDER = 4
ROWS_PER_LANGUAGE = 500
LETTER = regex.compile(r"\p{L}")


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().split()


def context_counts(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, context, follower, n) over the words of ``labelled``'s columns lang and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(words_of(text))
            for lang, counts in words.items():
                seen: Counter = Counter()
                for word, n in counts.items():
                    coded = b" " + word + b" "
                    for i in range(1, len(coded)):
                        for k in range(min(i, order) + 1):
                            seen[coded[i - k:i + 1]] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen)), pa.array([g[:-1] for g in seen], pa.binary()),
                     pa.array([g[-1] for g in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())],
                    names=["lang", "context", "follower", "n"])
    return (labelled.select("lang", "text").mapInArrow(run, "lang string, context binary, follower int, n long")
            .groupBy("lang", "context", "follower").agg(F.sum("n").alias("n")))


class PpmScorer:
    """Code lengths under frozen ``counts``: rows of (lang, context, follower, n)."""

    def __init__(self, counts: list[tuple], order: int = ORDER):
        self.order = order
        self.langs = sorted({r[0] for r in counts})
        self.trees = {lang: defaultdict(dict) for lang in self.langs}
        for lang, context, follower, n in counts:
            self.trees[lang][bytes(context)][follower] = n
        self.escapes = {lang: {c: (sum(f.values()), len(f)) for c, f in tree.items()}
                        for lang, tree in self.trees.items()}
        self.windows = Memo(lambda w: tuple(float(self.bits(lang, w[:-1], w[-1])) for lang in self.langs), 600_000)

    def bits(self, lang: str, context: bytes, byte: int) -> float:
        """Bits for one byte after ``context`` (at most ``order`` bytes)."""
        tree, known, bits = self.trees[lang], self.escapes[lang], 0.0
        for k in range(len(context) + 1):
            total, distinct = known.get(context[k:], (0, 0))
            if total:
                if n := tree[context[k:]].get(byte):
                    return bits - log2(n / (total + distinct))
                bits -= log2(distinct / (total + distinct))
        return bits + 8.0  # seen in no context: any byte is as likely

    def word_bits(self, word: bytes) -> list[float]:
        """The word's code length in every language. Plain numbers: arrays this short cost more."""
        coded, order = b" " + word + b" ", self.order
        windows = [coded[max(0, i - order):i + 1] for i in range(1, len(coded))]
        return list(map(sum, zip(*map(self.windows.__getitem__, windows))))


def training_rows(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` whole texts of each language, chosen by a hash of the id."""
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return docs
    share = F.create_map([F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    return docs.where(in_share(F.xxhash64("id", F.lit("train")), share[F.col("lang")]))


def predict_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``, learned from ``labelled`` (id, lang,
    text), of which about ``rows_per_language`` rows for each language are used.

    ``score`` is the language's posterior probability if all are equally likely beforehand. A
    null text, one without any letter, and every text when nothing could be learned get ``und``
    and 0. Equal code lengths go to the language that sorts first."""
    usable = labelled.select("id", "lang", "text").where("lang is not null and text is not null")
    rows = context_counts(training_rows(usable, rows_per_language)).toArrow().to_pydict()
    counts = list(zip(rows["lang"], rows["context"], rows["follower"], rows["n"]))
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # bounded by rows_per_language

    def start():
        scorer = PpmScorer(shared.value)
        table = np.zeros((200_001, max(1, len(scorer.langs))))
        place: dict[bytes, int] = {}

        def add(word: bytes) -> int:
            if len(place) == len(table) - 1:
                place.clear()
            place[word] = at = len(place)
            table[at] = scorer.word_bits(word)
            return at

        def total(words: list[bytes]) -> np.ndarray:
            bits = np.zeros(table.shape[1])
            for i in range(0, len(words), 50_000):  # fewer words than the table has rows
                part = words[i:i + 50_000]
                if len(place) + len(part) >= len(table):
                    place.clear()
                at = [place[w] if w in place else add(w) for w in part]
                bits += table[at].sum(axis=0)
            return bits

        def predict(text: str | None) -> tuple[str, float]:
            if text is None or not scorer.langs or not LETTER.search(text):
                return "und", 0.0
            bits = total(words_of(text))
            best = int(bits.argmin())
            return scorer.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return predict
    return map_texts(docs, id_col, text_col, start, {"lang_pred": "string", "score": "double"}, empty_for_null=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language. A fifth of the documents, by a checksum of the id, is
    held out: their languages are never learned from, so accuracy can be measured on them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labelled = docs.where(~held_out).select(F.col("doc_id").alias("id"), "lang", "text")
    return predict_languages(docs, labelled).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
