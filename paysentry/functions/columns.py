"""Column expressions shared by the feature jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values a user-level count treats as failure and success (exact text).
FAIL_STATUS = "fail"
SUCCESS_STATUS = "success"
# Lower-cased statuses that an attempt-level feature does not treat as failure.
NON_FAILING_STATUSES = ["success", "approved"]
# Card holder names that are placeholders rather than a person's name.
SUSPICIOUS_HOLDERS = ["UNKNOWN", "VALUED CUSTOMER", "CARDHOLDER", "NO NAME"]
# Lower-cased card types that are not tied to a bank account.
PREPAID_CARD_TYPES = ["prepaid", "virtual"]
# Fill value for missing text in attempt features, and for missing categories per user.
UNKNOWN_TEXT = "UNKNOWN"
UNKNOWN_CATEGORY = "unknown"
MICRO_PAYMENT_LIMIT = 2.0
AVERAGE_SMOOTHING = 0.001

MICROS_PER_SECOND = 1e6
MICROS_PER_MINUTE = 6e7


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, 0 where it is false or unknown."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_MINUTE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_SECOND)


def same_country(a: Column | str, b: Column | str) -> Column:
    """1 when both countries are known and equal, else 0."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return flag(a == b)


def country_mismatch(a: Column | str, b: Column | str) -> Column:
    """1 unless both countries are known and equal."""
    return F.lit(1) - same_country(a, b)


def is_failed_attempt(status: Column | str = "status") -> Column:
    """Attempt-level failure: anything but success or approved, missing included."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lit(1) - flag(F.lower(s).isin(*NON_FAILING_STATUSES))


def is_cvv_error(error_group: Column | str = "error_group") -> Column:
    e = F.col(error_group) if isinstance(error_group, str) else error_group
    return flag(F.lower(e).contains("cvv"))


def email_domain(email: Column | str = "email") -> Column:
    """Text between the first and second '@', as typed; '' when empty, null without '@'."""
    e = F.col(email) if isinstance(email, str) else email
    return F.get(F.split(e, "@"), 1)


def unicode_digit_count(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(t, F.lit(r"\p{Nd}")), F.lit(0)).cast("int")


def first_word(text: Column | str) -> Column:
    """First run of non-white-space characters, '' when there is none."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(t, r"(?U)\S+", 0)


def name_in_email(card_holder: Column | str, email: Column | str) -> Column:
    """1 when the holder's first word occurs in the address, ignoring case."""
    h = F.col(card_holder) if isinstance(card_holder, str) else card_holder
    e = F.col(email) if isinstance(email, str) else email
    word = F.lower(first_word(h))
    return flag(
        (h != F.lit(UNKNOWN_TEXT))
        & (e != F.lit(UNKNOWN_TEXT))
        & (word != F.lit(""))
        & F.lower(e).contains(word)
    )


def is_suspicious_holder(card_holder: Column | str) -> Column:
    h = F.col(card_holder) if isinstance(card_holder, str) else card_holder
    return flag(F.upper(h).isin(*SUSPICIOUS_HOLDERS))


def is_prepaid_card(card_type: Column | str) -> Column:
    c = F.col(card_type) if isinstance(card_type, str) else card_type
    return flag(F.lower(c).isin(*PREPAID_CARD_TYPES))


def first_attempt_order(ts: str = "timestamp_tr", tie: str = "id_tr") -> Column:
    """Sort key of a user's history: time ascending with missing times last, then ``tie``."""
    return F.struct(F.col(ts).isNull().alias("no_time"), F.col(ts).alias("t"), F.col(tie).alias("k"))


def log1p_or_null(c: Column | str) -> Column:
    """ln(1 + x), null at or below -1 instead of NaN or -infinity."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > F.lit(-1.0), F.log1p(c))
