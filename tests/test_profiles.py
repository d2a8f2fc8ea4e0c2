import datetime as dt

from campusflow.operators.profiles import profile_versions
from campusflow.plans import directory as Q
from campusflow.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


def test_history_matches_sql(spark, duck, root):
    assert_same_rows(Q.profile_history(spark, root), duck, Q.PROFILE_HISTORY_SQL)


def test_versions(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    names = SCHEMAS["students"].names
    students = spark.createDataFrame(
        [tuple({"id": i, "name": "Ann", "email": "a@x.org", "phone": None, "level": "100"}.get(c) for c in names) for i in (1, 2)],
        SCHEMAS["students"])
    edits = [(1, 1, "level", "200", day(3)), (2, 1, "level", "300", day(3)), (3, 1, "phone", "1", day(2)),
             (4, 1, "phone", None, day(4)), (5, 1, "phone", None, day(5)), (6, 1, "name", "Ann", day(6)),
             (7, 1, "name", "Bo", None), (8, 1, "age", "9", day(7)), (9, 9, "name", "Cy", day(1))]
    names = SCHEMAS["app_updates"].names
    updates = spark.createDataFrame(
        [tuple(dict(zip(("id", "user_id", "field", "value", "changed_at"), e), kind="profile").get(c) for c in names)
         for e in edits], SCHEMAS["app_updates"])
    got = sorted(tuple(r) for r in profile_versions(students, updates).collect())
    assert got == [(1, 1, None, day(2), "Ann", "a@x.org", None, "100"), (1, 2, day(2), day(3), "Ann", "a@x.org", "1", "100"),
                   (1, 3, day(3), day(4), "Ann", "a@x.org", "1", "300"), (1, 4, day(4), None, "Ann", "a@x.org", None, "300"),
                   (2, 1, None, None, "Ann", "a@x.org", None, "100")]
