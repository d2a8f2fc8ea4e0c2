"""Outbox, device and sync queries. Nothing is sent; rows are written for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import directory as D
from campusflow.operators import intake as I
from campusflow.operators import outbox as O
from campusflow.operators.sync import changes_since
from campusflow.sources.store import RunOutputs, write_and_reload, write_parquet
from campusflow.sources.tables import Tables


def bulk_mail_outbox(spark: SparkSession, root: str, template_name: str = "Reminder",
                     programme_id=None, level=None, out_dir: str | None = None) -> DataFrame:
    """One pending outbox row per audience student; appended as one outbox batch."""
    run = RunOutputs(spark, "bulk_mail_outbox", out_dir)
    students = Tables(spark, root).students
    rows = O.bulk_mail(D.mail_audience(students, programme_id, level), students, template_name)
    return write_and_reload(rows, run.batch("outbox_bulk"))


def campaign_recipients(spark: SparkSession, root: str, campaigns: DataFrame) -> DataFrame:
    return O.campaign_recipients(campaigns)


def mail_merge(spark: SparkSession, root: str, rows: DataFrame,
               templates: DataFrame | None = None) -> DataFrame:
    return O.mail_merge(rows, templates if templates is not None else O.standard_templates(spark))


def device_tokens(spark: SparkSession, root: str, devices: DataFrame, users: DataFrame) -> DataFrame:
    return O.device_tokens(devices, users)


def push_payloads(spark: SparkSession, root: str, notifications: DataFrame,
                  devices: DataFrame) -> DataFrame:
    return O.push_payloads(notifications, devices)


def delivery_tally(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    return O.delivery_tally(deliveries)


def sync_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each student's mobile app has to fetch since it last synced."""
    t = Tables(spark, root)
    return changes_since(t.sync_cursors, t.students, t.calendar_events, t.student_documents, t.app_updates)


def upload_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the waiting requests: uploads as pending documents, device registrations and audit rows.

    Ids go on from the largest stored one of each kind. Audit rows naming no
    administrator are dropped; uploads without a type or a path and devices
    without a token go to quarantine. Appended rows go to new batches of their
    tables; returns (table_name, id) of every appended row.
    """
    run = RunOutputs(spark, "upload_intake", out_dir)
    t = Tables(spark, root)
    kind = F.col("kind")
    waiting = t.intake_requests.where("stored_id is null")
    incomplete = (((kind == "document") & (F.col("document_type").isNull() | F.col("file_path").isNull()))
                  | ((kind == "device") & F.col("device_token").isNull()))
    write_parquet(waiting.where(incomplete), run.quarantine())

    def requested(name: str, at: str) -> DataFrame:
        return waiting.where((kind == name) & ~incomplete).withColumnRenamed("submitted_at", at)

    def stored(name: str) -> DataFrame:
        return t.intake_requests.where(kind == name).select(F.col("stored_id").alias("id"))

    docs = write_and_reload(I.append_uploads(t.student_documents, requested("document", "uploaded_at")),
                            run.batch("student_documents"))
    devices = requested("device", "registered_at").withColumnRenamed("student_id", "user_id")
    devs = write_and_reload(I.register_devices(stored("device"), devices), run.batch("mobile_devices"))
    audit = write_and_reload(I.append_audit(stored("audit"), requested("audit", "timestamp"), t.administrators),
                             run.batch("audit_logs"))
    return (docs.select(F.lit("student_documents").alias("table_name"), "id")
            .unionByName(devs.select(F.lit("mobile_devices").alias("table_name"), "id"))
            .unionByName(audit.select(F.lit("audit_logs").alias("table_name"), "id")))
