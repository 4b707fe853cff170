"""Distinct counts for any span of days, answered from daily summaries."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from paysentry.operators.activity_days import calendar_counts, daily_activity, span_counts
from paysentry.plans.analytics import user_distinct_counts_by_period
from tests.conftest import data_root
from tests.oracle import duck

COUNTS = ["unique_cards", "unique_pay_countries", "unique_error_groups"]
EXACT_SQL = """
SELECT id_user, CAST(date_trunc(unit, timestamp_tr) AS DATE) AS period_start, months, count(*) AS trans_count,
       count(DISTINCT card_mask_hash) AS unique_cards, count(DISTINCT payment_country) AS unique_pay_countries,
       count(DISTINCT error_group) AS unique_error_groups
FROM train_transactions, (VALUES ('month', 1), ('quarter', 3)) AS p(unit, months)
WHERE id_user IS NOT NULL AND timestamp_tr IS NOT NULL
GROUP BY id_user, period_start, months
"""
SCHEMA = "id_user long, timestamp_tr timestamp_ntz, card_mask_hash string, payment_country string, error_group string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_and_quarters_are_close_to_exact(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    keys = ["id_user", "period_start", "months"]
    got = user_distinct_counts_by_period(spark, data_dir).toPandas()
    want = duck(data_dir, EXACT_SQL)
    for table in (got, want):
        table["period_start"] = table["period_start"].astype("datetime64[ns]")
    both = got.merge(want, on=keys, suffixes=("", "_exact"))
    assert len(both) == len(got) == len(want) > 0
    assert (both.trans_count == both.trans_count_exact).all()
    for name in COUNTS:
        exact = both[f"{name}_exact"]
        assert ((both[name] - exact).abs() <= (0.05 * exact).clip(lower=1)).all()


def test_any_span_and_attempts_that_arrive_later(spark):
    early = [(1, datetime(2024, 1, 31, 23, 59), "a", "DE", None), (1, datetime(2024, 2, 1), "a", "", "x"), (1, None, "z", "z", "z")]
    late = [(1, datetime(2024, 1, 31), "b", "DE", "X"), (1, datetime(2024, 4, 1), "c", "FR", None), (None, datetime(2024, 1, 1), "d", "d", "d")]
    kept = daily_activity(spark.createDataFrame(early, SCHEMA))
    days = kept.unionByName(daily_activity(spark.createDataFrame(late, SCHEMA)))
    assert [tuple(r) for r in span_counts(days, date(2024, 1, 31), date(2024, 2, 1)).collect()] == [(1, 3, 2, 2, 2)]
    got = {(r.period_start, r.months): tuple(r)[3:] for r in calendar_counts(days).collect()}
    assert got == {
        (date(2024, 1, 1), 1): (2, 2, 1, 1),
        (date(2024, 2, 1), 1): (1, 1, 1, 1),
        (date(2024, 4, 1), 1): (1, 1, 1, 0),
        (date(2024, 1, 1), 3): (3, 2, 2, 2),
        (date(2024, 4, 1), 3): (1, 1, 1, 0),
    }
    assert calendar_counts(days.limit(0)).count() == 0


def test_a_heavy_user_stays_within_the_error(spark):
    rows = spark.range(60_000).selectExpr(
        "1L id_user", "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(id % 60) timestamp_tr",
        "cast(id % 40000 as string) card_mask_hash", "'DE' payment_country", "cast(null as string) error_group",
    )
    quarter = calendar_counts(daily_activity(rows)).where("months = 3").first()
    assert abs(quarter.unique_cards - 40_000) <= 2_000
    assert (quarter.trans_count, quarter.unique_pay_countries, quarter.unique_error_groups) == (60_000, 1, 0)
