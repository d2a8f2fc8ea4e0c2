"""History of student profiles, from the edits that students make themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("name", "email", "phone", "level")


def profile_versions(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each student's profile, with the time from and to which it applied.

    The stored profile is the first version and has no start. Edits apply in
    order of time, then id; those of one moment make one version together. An
    edit may clear a field. Versions that change nothing are left out, as are
    edits without a time, to other fields, and of unknown students.
    """
    edits = updates.where((F.col("kind") == "profile") & F.col("field").isin(*FIELDS) & F.col("changed_at").isNotNull())
    # A value is wrapped, so that a cleared field differs from one that stays as it was.
    latest = [F.max_by(F.struct("value"), F.when(F.col("field") == name, F.col("id"))).alias(name) for name in FIELDS]
    edited = edits.groupBy(F.col("user_id").alias("student_id"), F.col("changed_at").alias("valid_from")).agg(*latest)
    stored = students.select(F.col("id").alias("student_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                             *[F.struct(F.col(name).alias("value")).alias(name) for name in FIELDS],
                             F.lit(True).alias("known"))

    by_time = Window.partitionBy("student_id").orderBy(F.asc_nulls_first("valid_from"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.unionByName(edited, allowMissingColumns=True).select(
        "student_id", "valid_from", F.first("known").over(so_far).alias("known"),
        F.struct(*[F.last(name, ignorenulls=True).over(so_far)["value"].alias(name) for name in FIELDS]).alias("profile"))
    changed = states.where("known").withColumn("before", F.lag("profile").over(by_time)).where(
        F.col("valid_from").isNull() | ~F.col("profile").eqNullSafe(F.col("before")))
    return changed.select("student_id", F.row_number().over(by_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"), "profile.*")
