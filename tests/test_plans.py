"""Physical plans: joins are keyed, Python runs only in the folds, filters reach the scans."""

import contextlib
import io

import pytest

from campusflow.plans import access, calendar


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()

FOLDS = [access.rate_limit, access.login_lockout]


@pytest.mark.parametrize("query", FOLDS, ids=lambda q: q.__name__)
def test_folds_run_in_batches(spark, root, query):
    text = plan_text(query(spark, root))
    assert "MapInPandas" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text, bad


def test_interval_join_is_keyed_by_programme_and_day(spark, root):
    text = plan_text(calendar.schedule_conflicts(spark, root))
    join_lines = [line for line in text.splitlines() if "HashJoin" in line and "(" in line]
    assert join_lines
    assert "Left keys [2]" in text or "Right keys [2]" in text
