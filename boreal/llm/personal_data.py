"""Personal data by boosted trees over candidate spans, in DataFrame functions only.

Strict rules find e-mail and IP addresses, payment cards and phone numbers; their spans are always
taken. Generators with a high recall propose more: long groups of digits, long unbroken strings as
keys have, and, as passwords may be short and hold any character, whatever unbroken string is assigned
or quoted. Candidates overlap rules' spans and each other. Boosted trees score each
by its form (length, kinds of characters, grouping) and its context (what stands before and after).
They learn from candidates of which the answer is known: digits are private if a rule confirms
them, strings if they are assigned to a name such as ``token`` or ``password``. The names are no
feature, so the trees carry over to other secrets that look and stand alike. For each kind a limit
is set on rows kept from training, where enough of what lies above it is right; a kind without
such a limit adds nothing.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import let, sums_before, total
from .texts import read_table

# Possessive repeats and look-behinds keep each scan linear without changing the matches.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9]){8,}+",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
    # In quotes, unless it names what follows, or after an assignment sign.
    "secret_value": r"""(?<=")[^\s"]{4,}+(?="(?!\s?[=:]))|(?<=')[^\s']{4,}+(?='(?!\s?[=:]))|(?<=[=:]\s{0,2})[^\s"']{4,}+""",
}
SECRET_NAME = r"(?i)(token|secret|passw(or)?d|api[_-]?key|auth)[\"']?\s*[=:]\s*[\"']?$"
CONTEXT = 24  # characters looked at on either side
TREES, DEPTH, SEED = 10, 3, 5
PRECISION = 0.95
FEATURES = ["length", "digits", "letters", "upper", "separators", "distinct", "assigned", "quoted", "after_letter", "before_letter"]


def matches(text: Column, pattern: str) -> Column:
    """Every match from left to right: first and end position in code points, the match itself,
    and what stands before and after it."""
    def placed(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(
            sums_before(F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("long"))),
            lambda before: F.transform(found, lambda m, i: let(
                F.get(before, i) + F.length(F.get(gaps, i)), lambda start: F.struct(
                    start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"),
                    F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("left"),
                    F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("right"))))))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string,left:string,right:string>>)")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column) -> Column:
    """Whether the digits' check sum is right: from the right, every second digit counts double."""
    def added(d: Column) -> Column:
        return total(F.transform(F.sequence(F.lit(1), F.length(d)), lambda i: let(
            F.substring(d, -i, F.lit(1)).cast("int") * (2 - i % 2), lambda x: (x - F.when(x > 9, 9).otherwise(0)).cast("long"))))
    return let(value, lambda d: added(d) % 10 == 0)


def confirmed(kind: str, m: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(m["value"], r"\."), lambda p: let(
            F.regexp_replace(p, "^0+", ""), lambda x: (F.length(x) < 3) | (F.length(x) == 3) & (x <= "255")))
    if kind == "card":
        return let(digits(m["value"]), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(digits(m["value"])).between(9, 15)
    return F.lit(True)


def features(m: Column) -> Column:
    v, size = m["value"], F.length(m["value"])

    def without(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(v, pattern, "")) / size
    return F.struct(
        size.cast("double").alias("length"), without("[0-9]+").alias("digits"), without("[a-z]+").alias("letters"),
        without("[A-Z]+").alias("upper"), without("[^A-Za-z0-9]+").alias("separators"),
        F.size(F.array_distinct(F.split(v, ""))).cast("double").alias("distinct"),
        m["left"].rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        (m["left"].rlike("[\"']$") & m["right"].rlike("^[\"']")).cast("double").alias("quoted"),
        m["left"].rlike(r"\p{L}\s?$").cast("double").alias("after_letter"),
        m["right"].rlike(r"^\s?\p{L}").cast("double").alias("before_letter"))


def tree_score(node, x: Column) -> Column:
    """A fitted tree as nested CASE expressions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[FEATURES[split.featureIndex()]] <= float(split.threshold()), tree_score(node.leftChild(), x)).otherwise(
        tree_score(node.rightChild(), x))


class SpanModel:
    """Boosted trees for candidate spans, and the score that each kind must reach."""

    def __init__(self, docs: DataFrame, text_col: str):
        self.model, self.limits = None, {}
        text = F.col(text_col).cast("string")

        def example(kind: str):
            return lambda m: F.struct(
                F.lit(kind).alias("kind"), features(m).alias("x"), self.answer(kind, m).cast("double").alias("label"),
                F.pmod(F.xxhash64(m["value"]), F.lit(3)).alias("fold"))
        known = F.concat(*[F.transform(matches(text, p), example(k)) for k, p in GENERATORS.items()])
        # equal texts teach as much as one; only their candidates are exchanged, not the texts
        taught = docs.where(text.isNotNull()).select(F.sha2(text, 256).alias("text_hash"), F.explode(F.array(known)).alias("known"))
        rows = cut_lineage(taught.where(F.size("known") > 0).dropDuplicates(["text_hash"])
                           .select(F.inline("known")).select("kind", "x.*", "label", "fold"))
        found = {r[0] for r in rows.where("fold > 0").select("label").distinct().collect()}
        if len(found) < 2:
            return
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("fold > 0"))
        self.model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED, cacheNodeIds=False).fit(vectors)
        scored = rows.where("fold = 0").select("kind", "label", F.round(self.score(F.struct(*FEATURES)), 2).alias("score"))
        tally: dict[str, list] = {}
        for r in scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
            tally.setdefault(r["kind"], []).append(r)
        for kind, steps in tally.items():  # the lowest limit above which enough is right
            right = n = 0
            for r in steps:
                right, n = right + r["right"], n + r["n"]
                if right >= PRECISION * n:
                    self.limits[kind] = r["score"]

    @staticmethod
    def answer(kind: str, m: Column) -> Column:
        return confirmed("card", m) | m["left"].endswith("+") if kind == "number" else m["left"].rlike(SECRET_NAME)

    def score(self, x: Column) -> Column:
        """Probability that a candidate is private."""
        margin = sum(F.lit(float(w)) * tree_score(t._java_obj.rootNode(), x)
                     for w, t in zip(self.model.treeWeights, self.model.trees))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, limit: float, m: Column) -> Column:
        return F.round(self.score(features(m)), 2) >= limit


def test_of(test, first):
    return lambda m: test(first, m)


SPAN = "struct<kind:string,start:bigint,end:bigint>"


def find_spans(text: Column, model: SpanModel) -> Column:
    """Struct of ``base``, the rules' spans by kind, then position, and ``added``, the candidates
    that the trees select and that no rule's span covers: a secret may hold digits that pass for a card."""
    def taken(kind: str, pattern: str, test) -> Column:
        return F.transform(F.filter(matches(text, pattern), test), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    base = F.concat(*[taken(k, p, test_of(confirmed, k)) for k, p in RULES.items()])
    added = [taken(k, GENERATORS[k], test_of(model.selects, limit)) for k, limit in sorted(model.limits.items())]
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def free(b: Column) -> Column:
        if not added:
            return none
        return F.filter(F.concat(*added), lambda a: ~F.exists(b, lambda s: (s["start"] <= a["start"]) & (a["end"] <= s["end"])))
    return let(base, lambda b: F.struct(b.alias("base"), free(b).alias("added")))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind's name."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def joined(s: Column) -> Column:
        # pieces are joined once at the end: a text may have thousands of spans
        acc = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at"))

        def step(a: Column, x: Column) -> Column:
            piece = F.concat(F.substring(text, (a["at"] + 1).cast("int"), (x["start"] - a["at"]).cast("int")),
                             F.lit("<"), F.upper(x["kind"]), F.lit(">"))
            return F.struct(F.when(x["start"] >= a["at"], F.array_append(a["out"], piece)).otherwise(a["out"]).alias("out"),
                            F.greatest(a["at"], x["end"]).alias("at"))
        return F.aggregate(s, acc, step, lambda a: F.concat(
            F.array_join(a["out"], ""), F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(let(ordered, joined))


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with private spans replaced in ``text_col``. Null and empty texts stay as they are,
    and all other columns and the number of rows do."""
    model, text = SpanModel(docs, text_col), F.col(text_col)
    redacted = let(find_spans(text, model), lambda s: redact(text, F.concat(s["base"], s["added"])))
    return docs.withColumn(text_col, F.when(text.isNotNull(), redacted))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document. A null text has none."""
    docs = read_table(spark, folder, "documents")
    spans = find_spans(F.coalesce("text", F.lit("")), SpanModel(docs, "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("s.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", F.explode(F.array(spans)).alias("s")).select(
        "doc_id", *map(count, RULES), F.sha2(listed(F.col("s.base")), 256).alias("base_sha256"),
        listed(F.concat("s.base", "s.added")).alias("spans"))
