"""What a student's app has to fetch, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from campusflow.operators.sync import changes_since
from campusflow.sources.schemas import SCHEMAS


def _table(spark, name, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def test_a_large_programme_is_found_in_parts(spark):
    day = lambda n: dt.datetime(2024, 3, n)
    students = [{"id": i, "name": "Ana", "email": f"{i}@x.org", "programme_id": 1 if i < 60 else None} for i in range(64)]
    cursors = [{"user_id": i, "last_sync": day(1 + i % 5) if i % 6 else None} for i in range(64)]
    events = [{"id": 100 + n, "title": "Exam", "date": day(9), "programme_id": 1, "created_at": day(n)} for n in range(1, 8)]
    changes = changes_since(_table(spark, "sync_cursors", cursors), _table(spark, "students", students),
                            _table(spark, "calendar_events", events), _table(spark, "student_documents", []),
                            _table(spark, "app_updates", []), part_students=10)
    got = changes.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.user_id, r.kind, r.item_id) for r in got) == [
        (i, "calendar", 100 + n) for i in range(60) for n in range(1, 8) if i % 6 == 0 or n > 1 + i % 5]
    assert len({r.task for r in got}) > 1
