"""Declared schemas of the stored tables.

Every scan uses one of these instead of inferring types, so a file with a
drifted type fails loudly at read time rather than deep inside a job.
Times are ``TIMESTAMP_NTZ`` holding UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "ts": TS,
    "money": MONEY,
    "boolean": T.BooleanType(),
}

SCHEMAS: dict[str, T.StructType] = {
    "programmes": _schema("id bigint, name string, description string, created_at ts"),
    "programme_levels": _schema("id bigint, programme_id bigint, level_name string, created_at ts"),
    "administrators": _schema("id bigint, name string, email string, role string, created_at ts"),
    "faq": _schema("id bigint, question string, answer string, category string"),
    "students": _schema(
        "id bigint, name string, email string, phone string, programme_id bigint, "
        "level string, status string, created_at ts"),
    "student_documents": _schema(
        "id bigint, student_id bigint, document_type string, file_path string, status string, "
        "admin_feedback string, uploaded_at ts, verified_at ts, verified_by bigint"),
    "payments": _schema(
        "id bigint, student_id bigint, amount money, payment_method string, description string, "
        "status string, transaction_id string, processor_response string, created_at ts"),
    "calendar_events": _schema(
        "id bigint, title string, description string, date ts, programme_id bigint, "
        "start_time ts, end_time ts, event_type string, location string, recurrence string, "
        "recurrence_end ts, max_participants int, parent_event_id bigint, created_at ts"),
    "support_tickets": _schema(
        "id bigint, student_id bigint, category string, subject string, description string, "
        "priority string, status string, created_at ts, updated_at ts, assigned_to bigint, "
        "resolution string, admin_id bigint"),
    "registrations": _schema(
        "seq bigint, name string, email string, phone string, programme string, level string, "
        "submitted_at ts"),
    "review_decisions": _schema(
        "seq bigint, document_id bigint, status string, feedback string, admin_id bigint, "
        "decided_at ts"),
    "access_log": _schema(
        "id bigint, ts ts, ip string, method string, path string, username string, "
        "success boolean, user_agent string"),
    "event_patches": T.StructType(
        _schema("seq bigint, event_id bigint").fields
        + [T.StructField("fields", T.ArrayType(T.StringType()), True)]
        + _schema("title string, description string, start_time ts, end_time ts, event_type string, "
                  "location string, max_participants int, requested_at ts").fields),
    "app_updates": _schema(
        "id bigint, kind string, user_id bigint, field string, value string, title string, "
        "message string, type string, changed_at ts"),
    "sync_cursors": _schema("user_id bigint, last_sync ts"),
    "intake_requests": _schema(
        "seq bigint, kind string, stored_id bigint, student_id bigint, admin_id bigint, document_type string, "
        "file_path string, device_token string, platform string, action string, description string, submitted_at ts"),
}
