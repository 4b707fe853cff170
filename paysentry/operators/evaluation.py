"""Scoring metrics, threshold tuning, folds and samples as distributed aggregations.

Nothing here collects scores to the driver: ROC-AUC is a rank sum computed with a
two-level prefix (per score bucket, then within bucket), the threshold sweep counts
each score once against the fixed 40-point grid, and folds and samples rank users
by a seeded hash so the result is independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import flag

# Decision thresholds 0.10, 0.12, ..., 0.88: 0.1 + i * ((0.1 + 0.02) - 0.1) in doubles.
THRESHOLD_START = 0.1
THRESHOLD_STEP = 0.02
THRESHOLD_COUNT = 40
FALLBACK_THRESHOLD = 0.5


def threshold_grid() -> list[float]:
    step = (THRESHOLD_START + THRESHOLD_STEP) - THRESHOLD_START
    return [THRESHOLD_START + i * step for i in range(THRESHOLD_COUNT)]


def stand_in_score(fail_count: str = "fail_count", unique_cards: str = "unique_cards") -> Column:
    """A transparent fraud score from two user features: s / (s + 10)."""
    s = F.col(fail_count) + F.col(unique_cards)
    return (s / (s + F.lit(10.0))).cast("double")


def roc_auc_by(
    scored: DataFrame, keys: list[str], label: str = "is_fraud", score: str = "score", buckets: int = 4096
) -> DataFrame:
    """Exact ROC-AUC per group of ``keys`` with ties counting one half: one row per group
    with (auc, n_pos, n_neg); auc is null when a class is empty.

    Scores are first counted per (group, distinct value).  The negatives below each value
    are a two-level prefix sum: the totals of all lower score buckets of the group (a
    small table of at most ``buckets`` rows per group) plus a running sum inside the
    value's own bucket, so no window ever spans all distinct scores of a group in one
    task.
    """
    counts = scored.groupBy(*keys, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    # Monotone bucket of the score: a logistic squash maps any real score into (0, 1).
    squash = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("s")))
    counts = counts.withColumn("b", F.floor(squash * F.lit(float(buckets))).cast("long"))
    per_bucket = counts.groupBy(*keys, "b").agg(F.sum("neg").alias("bneg"))
    lower = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "b", F.coalesce(F.sum("bneg").over(lower), F.lit(0)).alias("off"))
    within = Window.partitionBy(*keys, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        *keys, "s", "b", "pos", "neg", F.coalesce(F.sum("neg").over(within), F.lit(0)).alias("below")
    ).join(offsets, [*keys, "b"])
    wins = F.col("pos") * (F.col("off") + F.col("below") + F.lit(0.5) * F.col("neg"))
    total = ranked.groupBy(*keys).agg(
        F.sum(wins).alias("w"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return total.select(
        *keys,
        F.when((n_pos > 0) & (n_neg > 0), F.col("w") / (n_pos * n_neg).cast("double")).alias("auc"),
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
    )


def roc_auc(scored: DataFrame, label: str = "is_fraud", score: str = "score", buckets: int = 4096) -> DataFrame:
    """Exact ROC-AUC with ties counting one half; one row (auc, n_pos, n_neg)."""
    one = scored.withColumn("_all", F.lit(0))
    out = roc_auc_by(one, ["_all"], label, score, buckets)
    # An empty input still gives its one row: a null AUC and zero counts.
    empty = one.sparkSession.createDataFrame([(0,)], "_all int")
    return empty.join(out, "_all", "left").select(
        "auc",
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
    )


def roc_auc_binned(scored: DataFrame, label: str = "is_fraud", score: str = "score", bins: int = 1 << 16) -> DataFrame:
    """ROC-AUC from a fixed histogram of scores in [0, 1]: memory bounded by ``bins``.

    Scores sharing a bin are treated as ties, so the error is at most half the share
    of (positive, negative) pairs that fall in the same bin.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1))
    hist = scored.groupBy(b.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    below = F.coalesce(F.sum("neg").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = hist.select("pos", "neg", below.alias("below"))
    total = ranked.agg(
        F.sum(F.col("pos") * (F.col("below") + F.lit(0.5) * F.col("neg"))).alias("w"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return total.select(
        F.when((n_pos > 0) & (n_neg > 0), F.col("w") / (n_pos * n_neg).cast("double")).alias("auc"),
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
    )


def _passed_thresholds(score: Column) -> Column:
    """How many grid thresholds the score reaches (``score >= t``)."""
    grid = F.array(*[F.lit(t) for t in threshold_grid()])
    return F.size(F.filter(grid, lambda t: score >= t))


def threshold_sweep(scored: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """tp, fp, fn and F1 of ``score >= t`` at each of the 40 grid thresholds.

    Each score is counted once, in the bucket of how many grid points it reaches (at
    most 41 buckets); every bucket row is then spread over the 40 grid indices and
    summed, so the input is aggregated once.  An empty input gives 40 rows of zeros.
    """
    grid = threshold_grid()
    reached = scored.groupBy(_passed_thresholds(F.col(score)).alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    nothing = scored.sparkSession.range(1).select(F.lit(0).alias("k"), F.lit(0).alias("pos"), F.lit(0).alias("neg"))
    spread = reached.unionByName(nothing).select("k", "pos", "neg", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))).alias("i"))
    hit = F.col("i") < F.col("k")
    per_i = spread.groupBy("i").agg(
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("fn"),
    )
    thresholds = F.array(*[F.lit(t) for t in grid])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    denom = F.lit(2) * tp + fp + fn
    return per_i.select(
        F.col("i").cast("int").alias("i"),
        F.element_at(thresholds, F.col("i") + 1).alias("threshold"),
        "tp",
        "fp",
        "fn",
        F.when(denom > 0, (F.lit(2.0) * tp) / denom).otherwise(F.lit(0.0)).alias("f1"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The smallest grid index with the highest F1; (null, 0.5, 0.0) when all F1 are 0."""
    best = sweep.agg(
        F.min_by(F.struct("i", "threshold", "f1"), F.struct(-F.col("f1"), F.col("i"))).alias("b"),
        F.max("f1").alias("top"),
    )
    found = F.col("top") > 0
    return best.select(
        F.when(found, F.col("b.i")).cast("int").alias("i"),
        F.when(found, F.col("b.threshold")).otherwise(F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        F.when(found, F.col("b.f1")).otherwise(F.lit(0.0)).alias("f1"),
    )


def classification_metrics(scored: DataFrame, threshold: float, label: str = "is_fraud", score: str = "score") -> DataFrame:
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    c = scored.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(
        F.lit(threshold).alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def apply_threshold(scored: DataFrame, threshold: float, score: str = "score") -> DataFrame:
    return scored.select("id_user", score, flag(F.col(score) >= F.lit(threshold)).alias("is_fraud"))


def latest_share(users: DataFrame, share: int = 5, time: str = "timestamp_reg", key: str = "id_user") -> tuple | None:
    """``(time, key)`` of the first row among the latest ``1 / share`` of ``users``, ordered by
    both; None if these are none.  Rows without a time do not count.

    The row is found by counts per day, then per second of one day, and only the users of one
    second are sorted.
    """
    rest = users.where(F.col(time).isNotNull()).select(time, key)
    total = rest.count()
    if total < share:
        return None
    place = total - total // share
    for unit in ("day", "second"):
        part = F.date_trunc(unit, time)
        for row in rest.groupBy(part.alias("part")).count().orderBy("part").collect():
            if place < row["count"]:
                break
            place -= row["count"]
        rest = rest.where(part == F.lit(row["part"]))
    return tuple(rest.orderBy(time, key).offset(place).limit(1).first())


def class_weights(users: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per class: rows, balanced weight n / (2 n_c), and negatives / positives."""
    counts = users.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    neg = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(whole)
    pos = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(whole)
    return counts.select(
        F.col(label).cast("int").alias(label),
        "n",
        (total / (F.lit(2.0) * F.col("n"))).alias("balanced_weight"),
        F.when(pos > 0, neg / pos.cast("double")).alias("scale_pos_weight"),
    )


def seeded_hash(key: str, seed: int) -> Column:
    """A uniform pseudo-random sort key from the seed and the key alone."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def stratified_folds(
    users: DataFrame, k: int = 5, seed: int = 42, label: str = "is_fraud", key: str = "id_user", prefix_chars: int = 3
) -> DataFrame:
    """Assign each user a fold 0..k-1 so that per label the fold sizes differ by <= 1.

    Users are ranked within their label by a seeded hash; fold = rank mod k.  The rank
    is a two-level prefix: hash-prefix buckets (16**prefix_chars of them) give
    offsets from a small per-bucket count table, and each bucket ranks its own rows,
    so the majority class is never ranked in a single task.
    """
    h = users.select(key, label, seeded_hash(key, seed).alias("_h"))
    h = h.withColumn("_b", F.substring("_h", 1, prefix_chars))
    sizes = h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        label,
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key)) - 1
    ranked = h.select(key, label, "_b", local.alias("_r")).join(offsets, [label, "_b"])
    return ranked.select(
        F.col(key), F.col(label), ((F.col("_off") + F.col("_r")) % F.lit(k)).cast("int").alias("fold")
    )


def seeded_sample(users: DataFrame, n: int = 10000, seed: int = 42, key: str = "id_user") -> DataFrame:
    """min(n, rows) distinct keys, uniformly at random, fixed by the seed and the keys."""
    return (
        users.select(key, seeded_hash(key, seed).alias("_h"))
        .orderBy("_h", key)
        .limit(n)
        .select(key)
    )
