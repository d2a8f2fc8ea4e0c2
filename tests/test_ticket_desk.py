"""Assignment of waiting tickets, and groups of questions without an answer."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from campusflow.operators.assignment import assign_waiting
from campusflow.operators.questions import similar_sets
from campusflow.plans import helpdesk as Q
from campusflow.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", ["ticket_assignment", "unanswered_questions"])
def test_query_matches_sql(spark, duck, root, name):
    assert_same_rows(getattr(Q, name)(spark, root), duck, getattr(Q, f"{name.upper()}_SQL"))


def test_snapshot_has_every_ticket(spark, duck, root, tmp_path):
    given = {r.ticket_id: r.assigned_to for r in Q.ticket_assignment(spark, root, str(tmp_path)).collect()}
    folder, = os.listdir(tmp_path / "snapshots" / "support_tickets")
    new = spark.read.parquet(str(tmp_path / "snapshots" / "support_tickets" / folder)).select("id", "assigned_to").collect()
    before = dict(duck.execute("SELECT id, assigned_to FROM support_tickets").fetchall())
    assert {r.id: r.assigned_to for r in new} == before | given


def _tickets(spark, rows):
    names = SCHEMAS["support_tickets"].names
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SCHEMAS["support_tickets"])


def one_by_one(rows, staff):
    """Each waiting ticket in turn goes to whoever has the fewest."""
    load = Counter((r["category"], r["assigned_to"]) for r in rows if r["assigned_to"] in staff)
    order = ["urgent", "high", "medium", "low"]
    rank = lambda r: order.index(r["priority"] or "medium") if (r["priority"] or "medium") in order else 4
    late = dt.datetime.max
    given = {}
    for r in sorted((r for r in rows if r["assigned_to"] not in staff), key=lambda r: (rank(r), r["created_at"] or late, r["id"])):
        who = min(staff, key=lambda a: (load[r["category"], a], a), default=None)
        load[r["category"], who] += 1
        given[r["id"]] = who
    return given


@pytest.mark.parametrize("staff", [[], [4], [9, 2, 5, 7]])
def test_assignment_equals_giving_out_one_by_one(spark, staff):
    rng = random.Random(len(staff))
    rows = [{"id": i, "category": rng.choice(["a", "b", None]), "status": rng.choice(["open", "in_progress"]),
             "priority": rng.choice(["low", "medium", "high", "urgent", "Urgent", None]),
             "assigned_to": rng.choice([None, None, 2, 2, 5, 77]),
             "created_at": rng.choice([None, *(dt.datetime(2024, 1, d) for d in range(1, 9))])} for i in range(120)]
    names = SCHEMAS["administrators"].names
    admins = spark.createDataFrame([tuple(a if c == "id" else None for c in names) for a in staff], SCHEMAS["administrators"])
    closed = {"id": 999, "status": "closed", "category": "a"}
    got = {r.ticket_id: r.assigned_to for r in assign_waiting(_tickets(spark, [*rows, closed]), admins).collect()}
    assert got == one_by_one(rows, staff)


@pytest.mark.parametrize("share", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_equal_all_pairs(spark, share):
    rng = random.Random(5)
    sets = {frozenset(rng.sample("abcdefghijkl", rng.randrange(1, 12))) for _ in range(150)}
    sets |= {frozenset("abcd"), frozenset("abcde")}  # exactly 0.8 alike
    sets = dict(enumerate(sorted(sets, key=sorted)))
    frame = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set_id long, terms array<string>")
    got = [tuple(sorted(r)) for r in similar_sets(frame, share).collect()]
    want = {(i, j) for i in sets for j in sets if i < j and 10 * len(sets[i] & sets[j]) >= round(10 * share) * len(sets[i] | sets[j])}
    assert len(got) == len(want) and set(got) == want


def test_signatures_of_small_files_are_not_broadcast(spark, tmp_path):
    """The sets take little room as stored, but many times that once their signatures are made."""
    sets = [(i, sorted({f"w{i * k % 97}" for k in range(1, 20)})) for i in range(200)]
    spark.createDataFrame(sets, "set_id long, terms array<string>").write.parquet(str(tmp_path / "sets"))
    links = similar_sets(spark.read.parquet(str(tmp_path / "sets")), 0.8)
    plan = spark._jvm.PythonSQLUtils.explainString(links._jdf.queryExecution(), "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
