"""Daily summaries of user activity that answer distinct counts for any span of days.

A distinct count of a quarter is not the sum of its days' counts, so each day keeps a
mergeable sketch of the values seen instead of their number.  A sketch of a few values
takes a few bytes and is practically exact; it grows to 16 KB, with a standard error of
about 0.8%, only for a user with thousands of different values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counted column of the attempts, by the name of its count.
COUNTED = {
    "unique_cards": "card_mask_hash",
    "unique_pay_countries": "payment_country",
    "unique_error_groups": "error_group",
}
_SKETCH_BITS = 14
_CALENDAR = {1: "month", 3: "quarter"}


def distinct_sketch(text: str | Column) -> Column:
    """Aggregate: a mergeable sketch of a text column's distinct non-null values."""
    # Sketches skip empty texts, which are values here; the prefix makes them count.
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(text) if isinstance(text, str) else text), F.lit(_SKETCH_BITS))


def daily_activity(attempts: DataFrame) -> DataFrame:
    """Per user and day: the number of attempts and a sketch per counted column.  Attempts
    without a user or a time belong to no day and are left out."""
    dated = attempts.where("id_user is not null and timestamp_tr is not null")
    return dated.groupBy("id_user", F.to_date("timestamp_tr").alias("day")).agg(
        F.count(F.lit(1)).alias("trans_count"),
        *[distinct_sketch(column).alias(name) for name, column in COUNTED.items()],
    )


def merged_counts(days: DataFrame, *keys: str) -> DataFrame:
    """Counts per ``keys`` over all their days.  A day may be spread over several rows, so the
    summaries of attempts that arrive later are simply appended to the kept ones."""
    return days.groupBy(*keys).agg(
        F.sum("trans_count").alias("trans_count"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED],
    )


def span_counts(days: DataFrame, first: date, last: date) -> DataFrame:
    """Counts per user from the day ``first`` to the day ``last``, both included."""
    return merged_counts(days.where(F.col("day").between(first, last)), "id_user")


def calendar_counts(days: DataFrame) -> DataFrame:
    """Counts per user and calendar month (``months`` 1) and quarter (``months`` 3)."""
    periods = [
        F.struct(F.trunc("day", unit).alias("period_start"), F.lit(months).alias("months")) for months, unit in _CALENDAR.items()
    ]
    placed = days.withColumn("period", F.explode(F.array(*periods))).select("*", "period.*")
    return merged_counts(placed, "id_user", "period_start", "months")
