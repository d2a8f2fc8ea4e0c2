"""Mobile sync: per user, what changed strictly after that user's last sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Students of one programme whose calendar changes are found together.
PART_STUDENTS = 20_000


def _month(time: Column) -> Column:
    return (F.year(time) * 12 + F.month(time)).cast("int")


def changes_since(cursors: DataFrame, students: DataFrame, events: DataFrame, documents: DataFrame,
                  updates: DataFrame, part_students: int = PART_STUDENTS) -> DataFrame:
    """Rows (user_id, kind, item_id, changed_at) for changes after each cursor.

    ``cursors`` holds (user_id, last_sync); a user that never synced gets
    everything. ``updates`` holds profile edits and notifications. A profile
    also changes when its student is created, a calendar event of the student's
    programme when it is created, and a document when it is uploaded or
    verified, whichever is later. Calendar events meet the users by programme
    and month, so a user is only compared with months it has not seen. A large
    programme's users are dealt into parts, each of which gets the events, so
    that no task has all of them.
    """
    beginning = F.lit("0001-01-01").cast("timestamp_ntz")
    cur = cursors.select("user_id", F.coalesce("last_sync", beginning).alias("last_sync"))
    created = students.select(F.col("id").alias("user_id"), F.lit("profile").alias("kind"),
                              F.col("id").alias("item_id"), F.col("created_at").alias("changed_at"))
    edited = updates.select("user_id", "kind", F.col("id").alias("item_id"), "changed_at")
    handled = documents.select(F.col("student_id").alias("user_id"), F.lit("document").alias("kind"),
                               F.col("id").alias("item_id"),
                               F.greatest("uploaded_at", "verified_at").alias("changed_at"))
    own = (created.unionByName(edited).unionByName(handled).join(cur, "user_id")
           .where(F.col("changed_at") > F.col("last_sync")))

    parts = students.groupBy("programme_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(part_students)).alias("parts"))
    dated = events.where("created_at is not null").select(
        "programme_id", _month(F.col("created_at")).alias("month"), F.col("id").alias("item_id"),
        F.col("created_at").alias("changed_at")).join(parts, "programme_id")
    months = dated.select("programme_id", "month", "parts").distinct()
    meet = ["programme_id", "month", "part"]
    people = (students.select(F.col("id").alias("user_id"), "programme_id").join(cur, "user_id")
              .join(months, "programme_id").where(F.col("month") >= _month(F.col("last_sync")))
              .select("user_id", "last_sync", "programme_id", "month",
                      F.pmod(F.xxhash64("user_id"), "parts").alias("part")))
    # A count of tasks by the rows that they return: the rows that they read are few, and would share few tasks.
    tasks = parts.agg(F.sum("parts")).first()[0] or 1
    dealt = dated.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    calendar = (people.repartition(tasks, *meet).join(dealt.repartition(tasks, *meet), meet)
                .where(F.col("changed_at") > F.col("last_sync")).withColumn("kind", F.lit("calendar")))
    columns = ["user_id", "kind", "item_id", "changed_at"]
    return own.select(columns).unionByName(calendar.select(columns))
