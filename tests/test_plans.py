"""Physical-plan checks: the feature jobs stay in the JVM and never gather one group or
the whole table into a single task."""

from __future__ import annotations

import re

import pytest

from paysentry.plans import analytics, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: features.feature_table(s, d, "train"),
        lambda s, d: features.attempt_feature_table(s, d, "train"),
        lambda s, d: analytics.card_user_counts(s, d),
        lambda s, d: analytics.stratified_folds(s, d),
    ],
    ids=["user_features", "attempt_features", "card_user_counts", "stratified_folds"],
)
def test_no_python_and_no_single_task_step(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Every window has a partition key: "Window [...], [<keys>], [<order>]".
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line
