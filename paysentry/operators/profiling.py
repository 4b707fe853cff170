"""Profiles of the user feature table and of the attempts, as tables.

Each profile is one or two aggregations; statistics over many columns are computed in
a single pass (one ``agg`` with many expressions) and then unpivoted, so the input is
scanned once however many columns are profiled.  Ranks are computed on the small
aggregated results only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.columns import (
    FAIL_STATUS,
    country_mismatch,
    flag,
    log1p_or_null,
    nan_to_null,
)
from paysentry.operators.skew import salted_lookup

BOX_FEATURES = [
    ("log1p_total_amount", "total_amount", True),
    ("log1p_mins_to_first_trans", "mins_to_first_trans", True),
    ("log1p_activity_duration_mins", "activity_duration_mins", True),
    ("fail_count", "fail_count", False),
    ("unique_cards", "unique_cards", False),
]
RATE_FEATURES = ["card_type", "transaction_type", "match_reg_pay", "total_geo_mismatch"]
DRIFT_FEATURES = ["gender", "reg_country", "traffic_type", "card_type", "transaction_type"]


def strip_ws(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _long(df: DataFrame, ids: list[str], pairs: list[tuple[str, Column]], name: str, value: str) -> DataFrame:
    """Unpivot ``pairs`` of (label, column) into rows of (name, value)."""
    return df.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in pairs])
        ).alias("_kv"),
    ).select(*ids, f"_kv.{name}", f"_kv.{value}")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: declared type, non-null values, total rows and number of columns."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    pairs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.col("_n").alias("n_rows"), F.explode(F.array(*pairs)).alias("p")).select(
        "p.column_name",
        "p.column_type",
        "p.non_null",
        "n_rows",
        F.lit(len(fields)).alias("n_columns"),
    )


def class_distribution(users: DataFrame, label: str = "is_fraud") -> DataFrame:
    counts = users.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def exact_quantiles(
    long: DataFrame, keys: list[str], probs: list[float], value: str = "v", tie: Column | None = None
) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between the order statistics
    at positions floor and ceil of (n - 1) x p, without holding a group in one task.

    Values are range-partitioned by (group, value, tie-break), which cuts the global
    order into balanced contiguous pieces (the tie-break spreads runs of equal values);
    each piece is sorted locally and numbered with ``monotonically_increasing_id``
    (whose low 33 bits count rows within a partition).  A small table of rows per
    (partition, group) turns local numbers into exact ranks, and only the rows at the
    needed ranks are kept.  Returns one row per group with ``n`` and ``q<i>`` per
    probability.
    """
    tie = tie if tie is not None else F.xxhash64(*[F.col(k) for k in keys], F.col(value))
    ordered = (
        long.select(*keys, value, tie.alias("_tie"))
        .repartitionByRange(*keys, value, "_tie")
        .sortWithinPartitions(*keys, value, "_tie")
        .withColumn("_id", F.monotonically_increasing_id())
        .select(*keys, value, F.shiftright("_id", 33).alias("_part"), (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("_idx"))
    )
    pieces = ordered.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("n"),
    )
    totals = offsets.select(*keys, "n").distinct()
    wanted = totals.select(
        *keys,
        F.explode(
            F.array(
                *[F.floor((F.col("n") - 1) * F.lit(p)).cast("long") for p in probs]
                + [F.ceil((F.col("n") - 1) * F.lit(p)).cast("long") for p in probs]
            )
        ).alias("_r"),
    ).distinct()
    # Both small tables hold a few rows per group and partition: broadcast them.
    ranked = ordered.join(F.broadcast(offsets.select("_part", *keys, "_first", "_off")), ["_part", *keys]).select(
        *keys, value, (F.col("_off") + F.col("_idx") - F.col("_first")).alias("_r")
    )
    chosen = ranked.join(F.broadcast(wanted), [*keys, "_r"])
    stats = chosen.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_r", value))).alias("_at"))
    out = totals.join(stats, keys)
    cols = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo = F.element_at("_at", F.floor(pos).cast("long"))
        hi = F.element_at("_at", F.ceil(pos).cast("long"))
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(f"q{i}"))
    return out.select(*keys, "n", *cols)


def box_stats(
    features: DataFrame,
    label: str = "is_fraud",
    spec: list[tuple[str, str, bool]] = BOX_FEATURES,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Box-plot statistics per (feature, label): quartiles, whiskers and outlier count.

    Exact quartiles interpolate linearly between order statistics (``exact_quantiles``);
    ``approximate=True`` uses ``percentile_approx`` and returns values of the group
    whose rank is within 1/accuracy of the target.  Whiskers are the most extreme values
    within 1.5 IQR of the quartiles; values outside are outliers.
    """
    pairs = [(name, log1p_or_null(src) if logged else F.col(src).cast("double")) for name, src, logged in spec]
    ids = [label] + (["id_user"] if "id_user" in features.columns else [])
    long = _long(features, ids, pairs, "feature", "v").where(F.col("v").isNotNull())
    keys = ["feature", label]
    if approximate:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        quart = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, accuracy).alias("q")
        ).select(*keys, "n", *[F.col("q")[i].cast("double").alias(f"q{i}") for i in range(3)])
    else:
        tie = F.xxhash64("feature", "id_user") if "id_user" in ids else None
        quart = exact_quantiles(long, keys, [0.25, 0.5, 0.75], tie=tie)
    quart = quart.select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    # The quartile table has one row per (feature, label): a fixed, tiny size.
    fenced = long.join(F.broadcast(quart.select(*keys, "_lo", "_hi")), keys)
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    whiskers = fenced.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("v"))).alias("low"),
        F.max(F.when(inside, F.col("v"))).alias("high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return quart.join(whiskers, keys).select(
        "feature", F.col(label).cast("int").alias(label), "n", "q1", "median", "q3", "low", "high", "n_outliers"
    )


def fraud_rate_by_category(features: DataFrame, columns: list[str] = RATE_FEATURES, label: str = "is_fraud") -> DataFrame:
    pairs = [(c, F.col(c).cast("string")) for c in columns]
    long = _long(features, [label], pairs, "feature", "category_value").where(
        F.col("category_value").isNotNull()
    )
    rates = long.groupBy("feature", "category_value").agg(
        F.count(F.lit(1)).alias("n"), (F.avg(label) * F.lit(100.0)).alias("fraud_pct")
    )
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("fraud_pct"), F.asc("category_value"))
    )
    return rates.select("feature", "category_value", "n", "fraud_pct", rank.alias("rank"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("id_user",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each row is expanded into one (col_a, col_b, x, y) entry per unordered pair and the
    co-moment sums ``regr_sxx``/``regr_syy``/``regr_sxy`` are aggregated per pair (they
    skip entries where either value is null).  The aggregation pre-aggregates on every
    task into one buffer per pair, so only pairs x tasks rows are shuffled, and the
    plan stays small however many columns are profiled.  Both orders are emitted from
    the same sums, so the matrix is exactly symmetric; a constant column or fewer than
    two rows gives null.
    """
    cols = columns or numeric_columns(df)
    cast = {c: F.col(c).cast("double") for c in cols}
    pairs = [(a, cols[j]) for i, a in enumerate(cols) for j in range(i, len(cols))]
    entries = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), cast[a].alias("x"), cast[b].alias("y"))
            for a, b in pairs
        ]
    )
    long = df.select(F.explode(entries).alias("e")).select("e.*")
    sums = long.groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("xx"),
        F.regr_syy("y", "x").alias("yy"),
        F.regr_sxy("y", "x").alias("xy"),
    )
    ok = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    r = F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    corr = F.when(ok, F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(r))
    both = sums.select(
        F.explode(
            F.array(
                F.struct(F.col("col_a").alias("col_a"), F.col("col_b").alias("col_b"), corr.alias("corr")),
                F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), corr.alias("corr")),
            )
        ).alias("e")
    ).select("e.*")
    # The diagonal appears twice; keep one copy.
    return both.dropDuplicates(["col_a", "col_b"])


def top_label_correlations(corr: DataFrame, label: str = "is_fraud", k: int | None = 10) -> DataFrame:
    cand = corr.where((F.col("col_a") == label) & (F.col("col_b") != label)).select(
        F.col("col_b").alias("feature"), "corr"
    )
    order = [F.desc_nulls_last("corr"), F.asc("feature")]
    top = cand if k is None else cand.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature", "corr")


def email_domain_clean(email: Column | str = "email") -> Column:
    """Lower-cased, trimmed domain between the first and second '@'; null if empty."""
    e = F.col(email) if isinstance(email, str) else email
    d = F.lower(strip_ws(F.get(F.split(e, "@"), 1)))
    return F.when(d != F.lit(""), d)


def fraud_rate_by_email_domain(users: DataFrame) -> DataFrame:
    out = users.groupBy(email_domain_clean().alias("email_domain")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_fraud") == 1).alias("fraud_users")
    )
    return out.withColumn("fraud_pct", F.lit(100.0) * F.col("fraud_users") / F.col("users"))


def _labelled_attempts(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attempts of known users with the user's label (an inner join on the user key)."""
    return salted_lookup(transactions, users.select("id_user", "is_fraud", "reg_country"), "id_user", "inner")


def fraud_rate_by_hour(users: DataFrame, transactions: DataFrame) -> DataFrame:
    a = _labelled_attempts(users, transactions).where(F.col("timestamp_tr").isNotNull())
    out = a.groupBy(F.hour("timestamp_tr").alias("tx_hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_attempts"),
        F.count_if(F.col("status") == F.lit(FAIL_STATUS)).alias("_fails"),
    )
    return out.select(
        "tx_hour",
        "attempts",
        "fraud_attempts",
        (F.lit(100.0) * F.col("fraud_attempts") / F.col("attempts")).alias("fraud_pct"),
        (F.lit(100.0) * F.col("_fails") / F.col("attempts")).alias("fail_pct"),
    )


def decline_reason_profile(users: DataFrame, transactions: DataFrame) -> DataFrame:
    a = transactions.where(F.col("error_group").isNotNull()).withColumn(
        "reason", F.lower(strip_ws("error_group"))
    )
    a = salted_lookup(a, users.select("id_user", "is_fraud"), "id_user", "left")
    out = a.groupBy("reason").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("id_user").alias("users"),
        F.count_distinct(F.when(F.col("is_fraud") == 1, F.col("id_user"))).alias("fraud_users"),
    )
    return out.withColumn("is_cvv", flag(F.col("reason").contains("cvv")))


def geo_mismatch_profile(users: DataFrame, transactions: DataFrame) -> DataFrame:
    a = _labelled_attempts(users, transactions)
    score = (
        country_mismatch("reg_country", "payment_country")
        + country_mismatch("card_country", "payment_country")
        + country_mismatch("reg_country", "card_country")
    )
    out = a.groupBy(score.alias("geo_mismatch_score")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("is_fraud") == 1).alias("fraud_attempts")
    )
    return out.withColumn("fraud_pct", F.lit(100.0) * F.col("fraud_attempts") / F.col("attempts"))


def amount_pattern_rates(users: DataFrame, transactions: DataFrame) -> DataFrame:
    a = _labelled_attempts(users, transactions).withColumn("_amt", nan_to_null("amount"))
    amt = F.col("_amt")
    n = F.count(F.lit(1))
    out = a.groupBy("is_fraud").agg(
        n.alias("attempts"),
        F.count_if(amt < F.lit(2.0)).alias("_micro"),
        F.count_if((amt % F.lit(1.0)) == F.lit(0.0)).alias("_round"),
        F.count_if(amt.isNull()).alias("_null"),
    )
    return out.select(
        F.col("is_fraud").cast("int").alias("is_fraud"),
        "attempts",
        (F.lit(100.0) * F.col("_micro") / F.col("attempts")).alias("micro_pct"),
        (F.lit(100.0) * F.col("_round") / F.col("attempts")).alias("round_pct"),
        (F.lit(100.0) * F.col("_null") / F.col("attempts")).alias("null_pct"),
    )


def daily_activity_summary(by_split: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for split, tx in by_split.items():
        t = tx.where(F.col("timestamp_tr").isNotNull()).withColumn("_amt", nan_to_null("amount"))
        parts.append(
            t.groupBy(F.lit(split).alias("split"), F.to_date("timestamp_tr").alias("tx_date")).agg(
                F.count(F.lit(1)).alias("attempts"),
                F.count_if(F.col("status") == F.lit(FAIL_STATUS)).alias("fails"),
                F.count_distinct("id_user").alias("users"),
                F.coalesce(F.sum("_amt"), F.lit(0.0)).alias("amount_sum"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_drift(train: DataFrame, test: DataFrame, columns: list[str] = DRIFT_FEATURES) -> DataFrame:
    """Per feature and value (null included): users per split, shares, unseen-in-train flag."""
    both = train.select(F.lit("train").alias("split"), *columns).unionByName(
        test.select(F.lit("test").alias("split"), *columns)
    )
    long = _long(both, ["split"], [(c, F.col(c).cast("string")) for c in columns], "feature", "category_value")
    counts = long.groupBy("feature", "category_value").agg(
        F.count_if(F.col("split") == "train").alias("train_n"),
        F.count_if(F.col("split") == "test").alias("test_n"),
    )
    totals = Window.partitionBy("feature")
    return counts.select(
        "feature",
        "category_value",
        "train_n",
        "test_n",
        (F.lit(100.0) * F.col("train_n") / F.sum("train_n").over(totals)).alias("train_pct"),
        (F.lit(100.0) * F.col("test_n") / F.sum("test_n").over(totals)).alias("test_pct"),
        flag(F.col("category_value").isNotNull() & (F.col("train_n") == 0)).alias("unseen_in_train"),
    )


def key_integrity(users: DataFrame, transactions: DataFrame, split: str) -> DataFrame:
    """Counts of rows breaking the key assumptions of the feature jobs, one row per check.

    Each check is a single aggregation; the results are stacked with a union, so no
    step combines rows of different inputs.
    """

    def rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in checks.items()])
        pairs = [(n, F.col(n)) for n in checks]
        return _long(agg, [], pairs, "check_name", "n_rows").select(
            F.lit(split).alias("split"), "check_name", "n_rows"
        )

    per_user = users.groupBy("id_user").agg(F.count(F.lit(1)).alias("k"))
    dup = rows(per_user, {"duplicate_user_id": F.sum(F.when(F.col("k") > 1, F.col("k")))})
    known = users.select("id_user", "timestamp_reg", F.lit(True).alias("_known")).dropDuplicates(["id_user"])
    t = salted_lookup(transactions, known, "id_user", "left")
    attempt_checks = rows(
        t,
        {
            "null_user": F.count_if(F.col("id_user").isNull()),
            "unknown_user": F.count_if(F.col("id_user").isNotNull() & F.col("_known").isNull()),
            "null_time": F.count_if(F.col("timestamp_tr").isNull()),
            "before_registration": F.count_if(F.col("timestamp_tr") < F.col("timestamp_reg")),
        },
    )
    copies = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("k"))
    repeated = rows(copies, {"repeated_row": F.sum(F.col("k") - F.lit(1))})
    return dup.unionByName(attempt_checks).unionByName(repeated)
