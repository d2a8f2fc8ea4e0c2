import datetime as dt
import re

import pytest

from campusflow.operators import overviews as O
from campusflow.plans import overviews as Q
from campusflow.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", ["student_progress_report", "programme_performance_report", "payment_reconciliation",
                                  "portal_sessions", "cohort_report"])
def test_overview_matches_sql(spark, duck, root, name):
    assert_same_rows(getattr(Q, name)(spark, root), duck, getattr(Q, f"{name.upper()}_SQL"))


def test_what_counts_as_approval(spark):
    # Made-up processor responses, some of them broken on purpose.
    responses = ['{"message": "APPROVED"}', '{"code": 1, "status" : "approved"}', '{"status": "approved"', "approved",
                 '["approved"]', '{"result": {"status": "approved"}}', '{"status": 1}', "", None]
    names = SCHEMAS["payments"].names
    rows = [tuple({"id": i, "status": "failed", "processor_response": text}.get(c) for c in names)
            for i, text in enumerate(responses)]
    got = O.payment_disagreements(spark.createDataFrame(rows, SCHEMAS["payments"])).collect()
    assert sorted((r.payment_id, r.finding) for r in got) == [(0, "not_booked"), (1, "not_booked")]


def _visits(spark, rows):
    """Sessions of made-up requests ``(id, minute, ip, browser, path)`` from New Year 2024 on."""
    start, names = dt.datetime(2024, 1, 1), SCHEMAS["access_log"].names
    log = [tuple({"id": i, "ts": start + dt.timedelta(minutes=m), "ip": ip, "method": "GET", "path": path,
                  "user_agent": browser}.get(c) for c in names) for i, m, ip, browser, path in rows]
    got = O.portal_sessions(spark.createDataFrame(log, SCHEMAS["access_log"])).collect()
    minute = lambda at: (at - start) // dt.timedelta(minutes=1)
    return sorted(((r.ip, r.user_agent, minute(r.session_start), minute(r.session_end), r.requests, r.pages) for r in got), key=repr)


def test_a_visit_may_last_for_days(spark):
    # One address asks for one of three pages every 20 minutes for four days, pauses for half an hour, and goes on.
    minutes = [*range(0, 5760, 20), *range(5770, 8000, 20)]
    steady = [(i, m, "198.51.100.7", None, f"/{i % 3}") for i, m in enumerate(minutes)]
    late = [(9001, 1435, "198.51.100.7", "", "/"), (9002, 1445, "198.51.100.7", "", "/"), (9003, 1475, "198.51.100.7", "", "/")]
    assert _visits(spark, [*steady, steady[70], *late, late[1]]) == [
        ("198.51.100.7", "", 1435, 1445, 2, 1), ("198.51.100.7", "", 1475, 1475, 1, 1),
        ("198.51.100.7", None, 0, 5740, 288, 3), ("198.51.100.7", None, 5770, 7990, 112, 3)]


def test_requests_are_dealt_once_and_then_summed_up(spark, root):
    plan = spark._jvm.PythonSQLUtils.explainString(Q.portal_sessions(spark, root)._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len([columns for columns in moved if "path#" in columns]) == 2
    assert len([columns for columns in moved if "username#" in columns]) == 1
