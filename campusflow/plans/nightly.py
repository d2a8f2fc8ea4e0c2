"""The nightly run: all waiting requests applied in order, and one consistent new state published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import calendar as C
from campusflow.operators import intake as I
from campusflow.operators import outbox as O
from campusflow.sources.releases import Draft, Releases
from campusflow.sources.store import RunOutputs
from campusflow.sources.tables import Tables

MESSAGE = ["student_id", "recipient", "template", "subject", "body"]


def nightly_intake_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply sign-ups, uploads, review decisions and calendar patches; return the requests counted per stage.

    Each stage works on the tables as the stages before left them. The stored
    tables and the requests stay as they are. What is new is published as one
    version under ``releases`` in the output folder (see :class:`Releases`):

    - ``students``, ``student_documents``, ``mobile_devices``, ``audit_logs``
      and ``calendar_events`` in their new state;
    - ``outbox``: welcome messages and review notices;
    - ``rejected_requests``: stage, seq, reason and the request as JSON.

    If the run fails, the version before it stays the latest. As it starts from
    the stored tables, a repeated run publishes the same state again.
    """
    draft = Releases(spark, f"{RunOutputs(spark, 'nightly', out_dir).root}/releases").draft()
    stored = Tables(spark, root)

    signups = _requests(draft, "registrations", I.registration_intake(stored.registrations, stored.students, stored.programmes))
    students = draft.write("students", stored.students.unionByName(I.admitted_students(signups)))

    uploads = _requests(draft, "uploads", I.check_uploads(stored.intake_requests, stored.administrators))
    documents, devices, audit = _with_uploads(draft, stored, uploads)

    reviews = _requests(draft, "reviews", I.review_decisions(stored.review_decisions, documents, students))
    draft.write("student_documents", I.apply_reviews(documents, reviews))
    draft.write("audit_logs", audit.unionByName(I.review_audit(audit, reviews)))

    patched = draft.write("patched_events", C.patch_events(stored.calendar_events, stored.event_patches))
    patches = _requests(draft, "calendar", C.patch_outcomes(stored.event_patches, patched))
    draft.write("calendar_events", patched.drop("patched", "reason"))

    draft.write("outbox", O.welcome_messages(signups).select(*MESSAGE).unionByName(
        O.review_notices(reviews, students).select(*MESSAGE)).withColumn("status", F.lit("pending")))
    stages = {"registrations": signups, "uploads": uploads, "reviews": reviews, "calendar": patches}
    draft.write("rejected_requests", _union([_rejected(stage, rows) for stage, rows in stages.items()]))
    counts = draft.write("intake_runs", _union([_counts(stage, rows) for stage, rows in stages.items()]))
    draft.publish()
    return counts


def _requests(draft: Draft, stage: str, outcomes: DataFrame) -> DataFrame:
    """Store what a stage decided, so that everything after it reads the same decisions."""
    return draft.write(f"{stage}_outcomes", outcomes)


def _with_uploads(draft: Draft, stored: Tables, uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, devices and audit log with the accepted uploads, device registrations and audit rows."""
    def accepted(kind: str, at: str) -> DataFrame:
        return uploads.where(f"reason is null and kind = '{kind}'").withColumnRenamed("submitted_at", at)

    def earlier(kind: str, *columns: Column | str) -> DataFrame:
        rows = stored.intake_requests.where(f"stored_id is not null and kind = '{kind}'").dropDuplicates(["seq"])
        return rows.select(F.col("stored_id").alias("id"), *columns)

    documents = stored.student_documents
    documents = draft.write("uploaded_documents", documents.unionByName(
        I.append_uploads(documents, accepted("document", "uploaded_at"))))
    devices = earlier("device", F.col("student_id").alias("user_id"), "device_token", "platform",
                      F.col("submitted_at").alias("registered_at"))
    devices = draft.write("mobile_devices", devices.unionByName(I.register_devices(
        devices, accepted("device", "registered_at").withColumnRenamed("student_id", "user_id"))))
    audit = earlier("audit", "admin_id", "action", "description", F.col("submitted_at").alias("timestamp"))
    audit = draft.write("uploaded_audit", audit.unionByName(
        I.append_audit(audit, accepted("audit", "timestamp"), stored.administrators)))
    return documents, devices, audit


def _rejected(stage: str, outcomes: DataFrame) -> DataFrame:
    request = F.to_json(F.struct(*[c for c in outcomes.columns if c != "reason"]))
    return outcomes.where("reason is not null").select(F.lit(stage).alias("stage"), "seq", "reason", request.alias("request"))


def _counts(stage: str, outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("reason").isNull()).alias("accepted"),
                        F.count("reason").alias("rejected")).select(F.lit(stage).alias("stage"), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
