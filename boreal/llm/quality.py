"""Quality rules by distribution divergence, in DataFrame functions only.

Two histograms describe a document: its words' characters by class (upper-case letters, other
letters, marks and digits) and its words by how often each common word occurs. Each is compared
with every language's reference by the Jensen-Shannon distance, and the nearest language counts.
The references are the same histograms over all documents of a language. Tables, symbol spam and
shouting lie far from all of them, prose lies near one. Short texts give no stable histogram, so
each distance is used only from a minimum length on.

Base rules come first: too few words, or too many words in repeated passages.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import let, total
from .texts import read_table

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]+"
UPPER, UNMARKED = r"\p{Lu}+", r"[\p{L}\x20\x09-\x0D]+"  # the marks are what the second leaves
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
COMMON_EVERY = 1_200  # characters in a language's words among which a common word occurs at least once
MIN_CLASS_CHARS, MAX_CLASS_DISTANCE = 250, 0.21
MIN_COMMON_WORDS, MAX_COMMON_DISTANCE = 60, 0.79

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_distance"]


def words_in(text: Column) -> Column:
    inner = F.btrim(text, F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def matched(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` the matches of ``pattern`` take."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of five words occurring twice or more."""
    def covered(hashes: Column) -> Column:
        sorted_ = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            return F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        places = let(sorted_, lambda s: F.sort_array(F.transform(again(s), lambda x: x["i"])))
        return let(places, lambda p: total(F.transform(p, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW))))))
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    return F.when(F.size(words) > WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))).otherwise(F.lit(0).cast("long"))


def base_measures(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    return {"n_words": F.size(words).cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "marks": F.regexp_replace(text, UNMARKED, ""),
            "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
            "n_repeat_words": repeated_words(words)}


def divergence(p: Column, r: Column | float) -> Column:
    """One category's part of the Jensen-Shannon divergence, in bits."""
    r = F.lit(r) if isinstance(r, float) else r
    half = lambda x: F.when(x > 0, x / 2 * F.log2(2 * x / (p + r))).otherwise(F.lit(0.0))
    return half(p) + half(r)


class References:
    """The histograms of each language over all its documents. Only they come to the driver: a few
    shares of characters, and the common words, of which a language has under COMMON_EVERY."""

    def __init__(self, docs: DataFrame, lang_col: str, text_col: str):
        rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
        counts = cut_lineage(rows.select("lang", F.explode(words_in(F.col("text"))).alias("word")).groupBy("lang", "word").count())
        word, n = F.col("word"), F.col("count")
        sums = {r["lang"]: r for r in counts.groupBy("lang").agg(
            F.sum(n * F.length(word)).alias("all"), F.sum(n * matched(word, UPPER)).alias("upper"),
            F.sum(n * F.length(F.regexp_replace(word, UNMARKED, ""))).alias("marks")).collect()}
        self.classes = {lang: [r["upper"] / r["all"], r["marks"] / r["all"]] for lang, r in sums.items()}
        self.words: dict[str, dict[str, float]] = {lang: {} for lang in sums}
        if sums:
            least = F.create_map([F.lit(x) for lang, r in sums.items() for x in (lang, r["all"] / COMMON_EVERY)])
            for r in counts.where(F.col("count") >= least[F.col("lang")]).where("count > 1").collect():
                self.words[r["lang"]][r["word"]] = r["count"]
        for words in self.words.values():
            n = sum(words.values())
            words.update({w: c / n for w, c in words.items()})

    def class_distance(self, upper: Column, marks: Column) -> Column:
        """From the shares of upper-case letters and of marks; other letters are the rest."""
        return let(F.array(upper, marks, 1 - upper - marks), lambda shares: least_of(
            [sum(divergence(F.get(shares, F.lit(i)), float(r)) for i, r in enumerate([*ref, max(0.0, 1 - sum(ref))]))
             for ref in self.classes.values()]))

    def word_distance(self, words: Column) -> Column:
        """Common words are found by a slot for each hash, so a word costs one comparison."""
        common = sorted({w for ref in self.words.values() for w in ref})
        slots = 1024
        while len({xxhash.xxh64_intdigest(w, 42) % slots for w in common}) < len(common):
            slots *= 2
        place = {xxhash.xxh64_intdigest(w, 42) % slots: w for w in common}
        # text that splits into an array: the optimizer folds it to one constant
        entry = F.split(F.lit("\n".join(place.get(i, "") for i in range(slots))), "\n", -1)
        share = {lang: F.split(F.lit(" ".join(repr(ref.get(place.get(i, ""), 0.0)) for i in range(slots))), " ").cast("array<double>")
                 for lang, ref in self.words.items()}

        def runs(m: Column) -> Column:  # (slot, share) of a sorted array of slots
            starts = F.filter(F.sequence(F.lit(0), F.size(m) - 1),
                              lambda i: (i == 0) | (F.get(m, i) != F.coalesce(F.get(m, i - 1), F.lit(-1))))
            return let(starts, lambda s: F.transform(s, lambda at, i: F.struct(
                F.get(m, at).alias("slot"), ((F.coalesce(F.get(s, i + 1), F.size(m)) - at) / F.size(m)).alias("p"))))

        def distance(r: Column, lang: str) -> Column:  # a word that the text lacks adds half its share
            return F.aggregate(r, F.lit(0.5 if self.words[lang] else 1.0), lambda a, x: a + let(
                F.get(share[lang], x["slot"]), lambda ref: divergence(x["p"], ref) - ref / 2))

        def slot(w: Column) -> Column:
            return F.xxhash64(w).bitwiseAND(F.lit(slots - 1)).cast("int")
        longest = max((len(w.encode()) for w in common), default=0)
        hits = F.transform(F.filter(words, lambda w: (F.octet_length(w) <= longest) & (F.get(entry, slot(w)) == w)), slot)
        return let(F.sort_array(hits), lambda m: F.when(F.size(m) == 0, F.lit(1.0)).otherwise(
            let(runs(m), lambda r: least_of([distance(r, lang) for lang in self.words]))))


def least_of(divergences: list[Column]) -> Column:
    """The smallest Jensen-Shannon distance, from 0 to 1."""
    return F.sqrt(F.greatest(F.lit(0.0), F.least(*divergences, F.lit(1.0), F.lit(1.0))))


def measure_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", into: str = "quality") -> DataFrame:
    """``docs`` with one more column, named by ``into``: a struct of the base measures,
    ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    A null or blank text has no words and fails the base rules. A null language takes no part in
    the references; documents are judged by their text alone. Without any language the distances
    are 0 and the base rules decide."""
    refs = References(docs, lang_col, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def measures(t: Column, words: Column) -> Column:
        return F.struct(*[c.alias(n) for n, c in base_measures(t, words).items()], (
            F.when(F.size(words) >= MIN_COMMON_WORDS, refs.word_distance(words)).otherwise(0.0) if refs.classes else F.lit(0.0)
        ).alias("word_distance"))

    def with_classes(t: Column, m: Column) -> Column:
        near = F.when(m["word_chars"] >= MIN_CLASS_CHARS, refs.class_distance(
            matched(t, UPPER) / m["word_chars"], F.length(m["marks"]) / m["word_chars"])).otherwise(0.0)
        return F.struct(*[(matched(m["marks"], SYMBOLS) if n == "n_symbols" else m[n]).alias(n) for n in MEASURES], (near if refs.classes else F.lit(0.0)).alias("class_distance"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        kept = ~failed & (m["class_distance"] <= MAX_CLASS_DISTANCE) & (m["word_distance"] <= MAX_COMMON_DISTANCE)
        return F.struct(*[m[n].alias(n) for n in (*MEASURES, "class_distance")], failed.alias("base_failed"), kept.alias("kept"))
    return docs.withColumn(into, let(text, lambda t: let(let(let(words_in(t), lambda w: measures(t, w)), lambda m: with_classes(t, m)), judged)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures, distances and verdict for every document."""
    q = measure_quality(read_table(spark, folder, "documents"))
    return q.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")])
