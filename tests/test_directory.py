import datetime as dt

import pytest

from campusflow.operators import directory as D
from campusflow.plans import directory as Q
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (Q.roster_search, Q.ROSTER_SEARCH_SQL),
    (Q.roster_export, Q.ROSTER_EXPORT_SQL),
    (Q.review_queue, Q.REVIEW_QUEUE_SQL),
    (Q.programme_catalogue, Q.PROGRAMME_CATALOGUE_SQL),
    (Q.programme_names, Q.PROGRAMME_NAMES_SQL),
    (Q.recent_admin_activity, Q.RECENT_ADMIN_ACTIVITY_SQL),
    (Q.upcoming_events_per_student, Q.UPCOMING_EVENTS_PER_STUDENT_SQL),
    (Q.student_documents_newest, Q.STUDENT_DOCUMENTS_NEWEST_SQL),
    (Q.file_version_history, Q.FILE_VERSION_HISTORY_SQL),
    (Q.registration_email_lookup, Q.REGISTRATION_EMAIL_LOOKUP_SQL),
    (Q.mail_audience, Q.MAIL_AUDIENCE_SQL),
    (Q.push_audience, Q.PUSH_AUDIENCE_SQL),
    (Q.status_badges, Q.STATUS_BADGES_SQL),
    (Q.login_user_resolution, Q.LOGIN_USER_RESOLUTION_SQL),
    (Q.reviewer_workload, Q.REVIEWER_WORKLOAD_SQL),
])
def test_directory_matches_sql(spark, duck, root, query, sql):
    assert_same_rows(query(spark, root), duck, sql)


def _people(spark):
    return spark.createDataFrame(
        [(1, "Abc Lee", "abc@x.org", None, None, None, "active", dt.datetime(2024, 1, 2)),
         (2, "A\\B", "q@x.org", None, None, None, None, dt.datetime(2024, 1, 1)),
         (3, "ÉMILE", "e@x.org", None, None, None, "Active", None)],
        "id bigint, name string, email string, phone string, programme_id bigint, level string, "
        "status string, created_at timestamp_ntz")


def test_search_wildcards_and_backslash(spark):
    people = _people(spark)
    progs = spark.createDataFrame([], "id bigint, name string")
    docs = spark.createDataFrame([], "student_id bigint, status string")
    ids = lambda term: sorted(r.id for r in D.roster(people, progs, docs, term).collect())
    assert ids("a_c") == [1]
    assert ids("a\\b") == [2]
    assert ids("émile") == [3]
    assert ids("%") == [1, 2, 3]


def test_badges_and_title_case(spark):
    people = _people(spark)
    docs = spark.createDataFrame([(1, "in_review"), (1, None), (1, "pending")],
                                 "student_id bigint, status string")
    got = {(r.kind, r.status): r.badge for r in D.status_badges(people, docs).collect()}
    assert got[("student", "active")] == "🟢 active"
    assert got[("student", "Active")] == "⚪ Active"
    assert got[("student", None)] == "⚪ None"
    assert got[("document", "in_review")] == "⚪ In_Review"
    assert got[("document", None)] == "⚪ None"
    assert got[("document", "pending")] == "🟡 Pending"


def test_catalogue_keeps_comma_level_whole(spark):
    progs = spark.createDataFrame([(1, "P", None), (2, "Q", None)],
                                  "id bigint, name string, description string")
    levels = spark.createDataFrame([(1, "A,B"), (1, " 100"), (1, " 100")],
                                   "programme_id bigint, level_name string")
    students = spark.createDataFrame([], "id bigint, programme_id bigint")
    rows = {r.id: r for r in D.programme_catalogue(progs, students, levels).collect()}
    assert rows[1].levels == [" 100", "A,B"] and rows[2].levels == []
    assert rows[2].total_students == 0
