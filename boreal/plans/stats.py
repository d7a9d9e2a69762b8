"""Statistics over harvest authorizations: size quantiles, a reproducible stratified QA
sample, and district codes learned from location."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import rules as R
from ..sources.tables import read_spatial, read_table, usable

DISTRICTS = ("DSI", "DCR", "DNI", "DSC")


def harvest_area_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th, 90th and 99th percentiles of active harvest feature area (ha)
    per district code as stored (rank error about n/accuracy), with exact group sizes."""
    h = usable(read_spatial(spark, base, "harvest_auth")).where(F.col("life_cycle_status_code") == R.ACTIVE) \
        .select("feature_id", "admin_district_code", (G.area_m2("geom") / 10000.0).alias("ha")) \
        .dropDuplicates(["feature_id"])
    q = F.percentile_approx("ha", [0.10, 0.50, 0.90, 0.99], accuracy)
    g = h.groupBy(F.col("admin_district_code").alias("DISTRICT")).agg(F.count(F.lit(1)).alias("N"), q.alias("q"))
    return g.select("DISTRICT", "N", *[F.col("q")[i].alias(n) for i, n in enumerate(("P10", "P50", "P90", "P99"))])


def _uniform(col, seed: int):
    """A reproducible uniform number in [0, 1) per value and seed."""
    return (F.xxhash64(col, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))


def qa_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 20240901) -> DataFrame:
    """Exactly ceil(fraction * n) distinct harvest features from each district stratum (a
    missing code is its own stratum), uniformly without replacement, the same for the same seed.

    Every feature gets a hash-derived uniform key; the sample is the stratum's smallest keys.
    Only keys under a per-stratum threshold (a few standard deviations above the needed
    share) are ranked, so even a stratum holding a third of all rows ranks a small candidate
    set; a stratum left short is re-ranked with every key."""
    feats = read_table(spark, base, "harvest_auth").select(
        "feature_id", "map_label", F.col("admin_district_code").alias("stratum")).dropDuplicates(["feature_id"])
    feats = feats.withColumn("u", _uniform(F.col("feature_id"), seed))
    sizes = feats.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    need = sizes.withColumn("k", F.ceil(F.col("n") * fraction).cast("long")).withColumn(
        "t", F.least(F.lit(1.0), (F.col("k") + 4 * F.sqrt(F.col("k")) + 10) / F.col("n")))
    need = need.withColumnRenamed("stratum", "s")

    def pick(cands: DataFrame) -> DataFrame:
        w = Window.partitionBy("stratum").orderBy("u", "feature_id")
        return cands.withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.col("k"))

    # one row per stratum; AQE broadcasts it after measuring its size at run time
    cands = feats.join(need, feats["stratum"].eqNullSafe(need["s"])).where(F.col("u") < F.col("t"))
    chosen = pick(cands)
    got = chosen.groupBy("stratum").agg(F.count(F.lit(1)).alias("got"))
    short = need.join(got, need["s"].eqNullSafe(got["stratum"]), "left").where(
        F.coalesce(F.col("got"), F.lit(0)) < F.col("k")).select("s", "k")
    if short.limit(1).count():
        retry = pick(feats.join(short, feats["stratum"].eqNullSafe(short["s"])))
        done = chosen.join(short, chosen["stratum"].eqNullSafe(short["s"]), "left_anti")
        chosen = done.select("feature_id", "map_label", "stratum").unionByName(
            retry.select("feature_id", "map_label", "stratum"))
    return chosen.select(F.col("feature_id").alias("FEATURE_ID"), F.col("map_label").alias("MAP_LABEL"),
                         F.col("stratum").alias("STRATUM"))


def _anchors(spark, base) -> DataFrame:
    h = usable(read_spatial(spark, base, "harvest_auth")).select(
        "feature_id", "admin_district_code", "geom.xmin", "geom.ymin", "geom.xmax", "geom.ymax")
    return h.dropDuplicates(["feature_id"]).select(
        "feature_id", "admin_district_code",
        ((F.col("xmin") + F.col("xmax")) / 2).alias("x"), ((F.col("ymin") + F.col("ymax")) / 2).alias("y"))


CELL_SIZES = (2_000.0, 8_000.0, 32_000.0, 128_000.0, 512_000.0)


def train_district_model(train: DataFrame, cells=CELL_SIZES) -> DataFrame:
    """Majority district per grid cell at several resolutions: (level, cx, cy, code, support).
    Built from (x, y, code) rows with plain aggregations, so it scales with the data."""
    out = None
    for level, size in enumerate(cells):
        votes = train.groupBy(F.lit(level).alias("level"), F.floor(F.col("x") / size).alias("cx"),
                              F.floor(F.col("y") / size).alias("cy"), "code").agg(F.count(F.lit(1)).alias("votes"))
        best = votes.groupBy("level", "cx", "cy").agg(
            F.max(F.struct("votes", F.col("code"))).alias("b"), F.sum("votes").alias("support"))
        best = best.select("level", "cx", "cy", F.col("b.code").alias("code"), "support")
        out = best if out is None else out.unionByName(best)
    return out


def predict_district(model: DataFrame, points: DataFrame, cells=CELL_SIZES, min_support: int = 3) -> DataFrame:
    """Predicted code per (feature_id, x, y): the finest cell with at least ``min_support``
    training votes, falling back to coarser cells."""
    cand = None
    for level, size in enumerate(cells):
        p = points.select("feature_id", F.lit(level).alias("level"), F.floor(F.col("x") / size).alias("cx"),
                          F.floor(F.col("y") / size).alias("cy"))
        cand = p if cand is None else cand.unionByName(p)
    m = cand.join(model, ["level", "cx", "cy"]).withColumn(
        "rank", F.when(F.col("support") >= min_support, F.col("level")).otherwise(F.col("level") + len(cells)))
    return m.groupBy("feature_id").agg(F.min_by("code", "rank").alias("PREDICTED_DISTRICT"))


def district_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Districts for features whose stored code is missing or malformed, learned from the
    bounding-box centres of features with one of the four valid codes."""
    pts = _anchors(spark, base)
    valid = F.col("admin_district_code").isin(*DISTRICTS)
    model = train_district_model(pts.where(valid).select("x", "y", F.col("admin_district_code").alias("code")))
    todo = pts.where(~valid | F.col("admin_district_code").isNull())
    pred = predict_district(model, todo)
    return todo.join(pred, "feature_id", "left").select(
        F.col("feature_id").alias("FEATURE_ID"), F.col("admin_district_code").alias("STORED_CODE"),
        F.coalesce(F.col("PREDICTED_DISTRICT"), F.lit(DISTRICTS[0])).alias("PREDICTED_DISTRICT"))


def district_holdout_accuracy(spark: SparkSession, base: str, folds: int = 5) -> float:
    """Share of a held-out fifth of the valid-coded features (chosen by feature_id) whose
    prediction, trained on the rest, matches the stored code."""
    pts = _anchors(spark, base).where(F.col("admin_district_code").isin(*DISTRICTS))
    held = F.pmod(F.col("feature_id"), F.lit(folds)) == 0
    model = train_district_model(pts.where(~held).select("x", "y", F.col("admin_district_code").alias("code")))
    test = pts.where(held)
    pred = predict_district(model, test)
    row = test.join(pred, "feature_id", "left").agg(
        F.avg(F.when(F.col("PREDICTED_DISTRICT") == F.col("admin_district_code"), 1.0).otherwise(0.0))).first()
    return float(row[0] or 0.0)
