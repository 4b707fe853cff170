"""Attempts in the time before a moment: how busy a card or a user was in sliding windows.

A sliding count is a running sum of changes: an attempt adds 1 at its own time and takes it
back one window length later.  A distinct count works the same way, with a member (the user
of a card, the card of a user) taken back when it is seen again, if that is sooner.

Windows are a day long at most, so the attempts of a day and of the day before are all that a
day's counts need.  Each attempt is sent once to its own day and once to the next; everything
else happens where it arrives.  No card or user is ordered in one task, only a day of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import is_failed_attempt, micros_between

_TIME = "timestamp_tr"


def _micros(time: Column) -> Column:
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def _by_day(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Timed attempts of each key and day, with those of the day before (not ``own``) if there
    are own ones."""
    date = F.col(_TIME).cast("date")
    sent = rows.where(F.col(key).isNotNull() & F.col(_TIME).isNotNull()).select(
        key, _TIME, *columns, is_failed_attempt("status").alias("fails"), F.explode(F.array(date, F.date_add(date, 1))).alias("day")
    )
    here = sent.repartition(key, "day").withColumns({"own": date == F.col("day"), "at": _micros(F.col(_TIME))})
    return here.withColumn("busy", F.max("own").over(Window.partitionBy(key, "day"))).where("busy").drop("busy")


def _changes(members: dict[str, str], windows: dict[str, int]) -> Column:
    """What an attempt changes: at its own time, at the end of each window, and when a member is
    seen again before that."""
    ends = {w: F.col("at") + F.lit(seconds * 1_000_000) for w, seconds in windows.items()}
    none = F.lit(0)

    def change(at: Column, own: Column, values: dict[str, Column]) -> Column:
        names = [f"{n}_{w}" for w in windows for n in ("attempts", "fails", *members)]
        return F.struct(at.alias("at"), own.alias("own"), *[values.get(n, none).cast("int").alias(n) for n in names])

    has = {n: F.col(member).isNotNull().cast("int") for n, member in members.items()}
    again = {(n, w): F.coalesce(F.col(f"again_{n}") < ends[w], F.lit(False)).cast("int") for n in members for w in windows}
    start = {f"{n}_{w}": c for w in windows for n, c in {"attempts": F.lit(1), "fails": F.col("fails"), **has}.items()}
    changes = [change(F.col("at"), F.col("own"), start)]
    for w, end in ends.items():
        left = {f"{n}_{w}": -has[n] * (1 - again[n, w]) for n in members}
        changes.append(change(end, F.lit(False), {f"attempts_{w}": F.lit(-1), f"fails_{w}": -F.col("fails"), **left}))
    for n in members:
        changes.append(change(F.col(f"again_{n}"), F.lit(False), {f"{n}_{w}": -has[n] * again[n, w] for w in windows}))
    return F.array(*changes)


def sliding_counts(
    rows: DataFrame,
    key: str,
    members: dict[str, str],
    windows: dict[str, int],
    with_moment: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Per ``key`` and distinct ``timestamp_tr``: ``attempts``, ``fails`` and distinct members
    in the time before it, once for each window.  With ``keep``, each row has them beside these
    columns of its own instead.

    ``members`` maps an output name to the column whose distinct non-null values it counts;
    ``windows`` maps a suffix to a length in seconds, a day at most.  With ``with_moment`` the
    window is (t - length, t], otherwise [t - length, t).  Rows without key or time are left out.
    """
    if max(windows.values()) > 86_400:
        raise ValueError("windows are at most a day long")
    keep = keep or []
    attempts = _by_day(rows, key, list(dict.fromkeys([*members.values(), *keep])))
    for name, member in members.items():
        order = Window.partitionBy(key, "day", member).orderBy("at")
        attempts = attempts.withColumn(f"again_{name}", F.lead("at").over(order))
    changes = attempts.select(key, "day", _TIME, *keep, F.explode(_changes(members, windows)).alias("change")).select(
        key, "day", _TIME, *keep, "change.*"
    )
    # Later changes, and members that are not seen again, concern no attempt of this day.
    changes = changes.where(F.col("at") < _micros(F.date_add("day", 1).cast("timestamp_ntz")))
    until = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0 if with_moment else -1)
    totals = [f"{n}_{w}" for w in windows for n in ("attempts", "fails", *members)]
    counts = changes.select(key, "day", _TIME, *keep, "own", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in totals])
    counts = counts.where("own").drop("own")
    return (counts if keep else counts.distinct()).drop("day")


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Attempts, failures and distinct users of each card in the hour and the day up to each
    moment at which it was used."""
    counts = sliding_counts(transactions, "card_mask_hash", {"users": "id_user"}, {"1h": 3600, "24h": 86_400})
    return counts.withColumnRenamed(_TIME, "window_end")


def user_velocity(transactions: DataFrame) -> DataFrame:
    """Each attempt with its user's attempts and distinct cards in the ten minutes and the day
    before it; null without a user or a time."""
    counts = sliding_counts(
        transactions, "id_user", {"cards": "card_mask_hash"}, {"10m": 600, "24h": 86_400}, with_moment=False, keep=["id_tr"]
    )
    uncounted = transactions.where(F.col("id_user").isNull() | F.col(_TIME).isNull())
    return counts.select("id_tr", "id_user", _TIME, "attempts_10m", "cards_10m", "attempts_24h", "cards_24h").unionByName(
        uncounted.select("id_tr", "id_user", _TIME), allowMissingColumns=True
    )
