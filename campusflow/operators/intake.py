"""Validated intake and change batches.

Each operator takes the current table and a batch of requests in arrival
order (``seq``) and returns the outcome of every request, with the first
failed rule as the reason. "First valid request wins" is computed with
per-key minimum sequence numbers rather than a row-by-row loop, which gives
every later request the reason it would have got in sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.formats import valid_email, valid_phone
from campusflow.operators.sequencing import latest_by, rank_in_groups, rank_in_sequence

DOCUMENT_STATUSES = ("pending", "verified", "rejected")
TICKET_CATEGORIES = ("technical", "academic", "administrative", "financial")
PAYMENT_METHODS = ("card", "bank_transfer", "mobile_money")


def _blank(col: Column) -> Column:
    return col.isNull() | (col == "")


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def max_id(table: DataFrame) -> int:
    """The largest stored id (0 for an empty table), fetched as one scalar."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _assign_student_ids(outcomes: DataFrame, students: DataFrame) -> DataFrame:
    """student_id = max stored id + rank of the submission among accepted ones by seq."""
    accepted = rank_in_sequence(outcomes.where(F.col("reason").isNull()).select("seq"),
                                "seq", "_rank")
    numbered = accepted.select("seq", (F.lit(max_id(students)) + F.col("_rank"))
                               .alias("student_id"))
    return outcomes.join(numbered, "seq", "left")


def registration_intake(submissions: DataFrame, students: DataFrame,
                        programmes: DataFrame) -> DataFrame:
    """Admit sign-up submissions as students.

    Rules in order: a required field is empty; bad email; bad phone; email
    held by a stored student or by an earlier accepted submission (exact,
    case-sensitive); unknown programme name. Redelivered copies (same seq)
    count once. Returns the submissions with ``outcome``, ``reason``,
    ``programme_id`` (lowest id with that name) and ``student_id``.
    """
    subs = submissions.dropDuplicates(["seq"])
    static = _first_reason(
        (_blank(F.col("name")) | _blank(F.col("email")) | _blank(F.col("phone"))
         | _blank(F.col("programme")) | _blank(F.col("level")), "missing_field"),
        (~valid_email(F.col("email")), "invalid_email"),
        (~valid_phone(F.col("phone")), "invalid_phone"),
    )
    stored = students.select(F.col("email").alias("_stored_email")).distinct()
    prog_ids = programmes.groupBy(F.col("name").alias("programme")).agg(
        F.min("id").alias("_programme_id"))
    checked = (subs.withColumn("_static", static)
               .join(stored, F.col("email") == F.col("_stored_email"), "left")
               .join(prog_ids, "programme", "left"))
    eligible = (F.col("_static").isNull() & F.col("_stored_email").isNull()
                & F.col("_programme_id").isNotNull())
    first = (checked.where(eligible).groupBy("email")
             .agg(F.min("seq").alias("_first_seq")))
    decided = checked.join(first, "email", "left").withColumn("reason", F.coalesce(
        F.col("_static"),
        F.when(F.col("_stored_email").isNotNull()
               | (F.col("_first_seq").isNotNull() & (F.col("_first_seq") < F.col("seq"))),
               F.lit("email_taken")),
        F.when(F.col("_programme_id").isNull(), F.lit("unknown_programme"))))
    outcomes = decided.select(
        *subs.columns,
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("_programme_id")).alias("programme_id"))
    return _assign_student_ids(outcomes, students)


def direct_insert(submissions: DataFrame, students: DataFrame) -> DataFrame:
    """Insert submissions with only not-null and unique-email checks."""
    subs = submissions.dropDuplicates(["seq"])
    stored = students.select(F.col("email").alias("_stored_email")).distinct()
    checked = (subs.withColumn("_static", _first_reason(
        (F.col("name").isNull() | F.col("email").isNull(), "missing_field")))
        .join(stored, F.col("email") == F.col("_stored_email"), "left"))
    eligible = F.col("_static").isNull() & F.col("_stored_email").isNull()
    first = checked.where(eligible).groupBy("email").agg(F.min("seq").alias("_first_seq"))
    decided = checked.join(first, "email", "left").withColumn("reason", F.coalesce(
        F.col("_static"),
        F.when(F.col("_stored_email").isNotNull() | (F.col("_first_seq") < F.col("seq")),
               F.lit("email_taken"))))
    outcomes = decided.select(
        *subs.columns,
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason")
    return _assign_student_ids(outcomes, students)


def admitted_students(outcomes: DataFrame, level_col: str = "level") -> DataFrame:
    """Accepted submissions shaped as student rows: status active, created at submission."""
    cols = outcomes.columns
    return outcomes.where(F.col("outcome") == "accepted").select(
        F.col("student_id").alias("id"), "name", "email", "phone",
        (F.col("programme_id") if "programme_id" in cols else F.lit(None).cast("bigint"))
        .alias("programme_id"),
        F.col(level_col).alias("level"), F.lit("active").alias("status"),
        F.col("submitted_at").alias("created_at"))


def review_decisions(decisions: DataFrame, documents: DataFrame, students: DataFrame) -> DataFrame:
    """Check reviewers' decisions: unknown document, orphan document, invalid status.

    Redelivered copies count once. Returns every decision with ``reason``
    (null when valid) and the document's ``student_id`` and ``document_type``.
    """
    decs = decisions.dropDuplicates(["seq"])
    docs = documents.select(F.col("id").alias("document_id"), "student_id", "document_type",
                            F.lit(True).alias("_known"))
    people = students.select(F.col("id").alias("student_id"), F.lit(True).alias("_person"))
    joined = decs.join(docs, "document_id", "left").join(people, "student_id", "left")
    reason = _first_reason(
        (F.col("_known").isNull(), "unknown_document"),
        (F.col("_person").isNull(), "orphan_document"),
        (~F.coalesce(F.col("status").isin(*DOCUMENT_STATUSES), F.lit(False)), "invalid_status"))
    return joined.select(*decs.columns, "student_id", "document_type", reason.alias("reason"))


def apply_reviews(documents: DataFrame, checked: DataFrame) -> DataFrame:
    """Upsert: per document the valid decision with the highest seq sets status,
    feedback (even null or empty), verification time and reviewer."""
    winners = latest_by(checked, "document_id", "seq",
                        ["status", "feedback", "decided_at", "admin_id"],
                        F.col("reason").isNull())
    w = winners.select(F.col("document_id").alias("id"), F.lit(True).alias("_hit"),
                       F.col("status").alias("_status"), F.col("feedback").alias("_feedback"),
                       F.col("decided_at").alias("_at"), F.col("admin_id").alias("_by"))
    hit = F.col("_hit").isNotNull()
    return (documents.join(w, "id", "left").select(
        "id", "student_id", "document_type", "file_path",
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_feedback")).otherwise(F.col("admin_feedback")).alias("admin_feedback"),
        "uploaded_at",
        F.when(hit, F.col("_at")).otherwise(F.col("verified_at")).alias("verified_at"),
        F.when(hit, F.col("_by")).otherwise(F.col("verified_by")).alias("verified_by")))


#: The stored tables' rules: columns that must be set, columns without repeats, and references to another table's ids.
RULES = {
    "students": {"not_null": ["name", "email"], "unique": ["email"], "foreign_key": {"programme_id": "programmes"}},
    "programmes": {"not_null": ["name"]},
    "programme_levels": {"not_null": ["level_name"], "foreign_key": {"programme_id": "programmes"}},
    "student_documents": {"not_null": ["document_type", "file_path"],
                          "foreign_key": {"student_id": "students", "verified_by": "administrators"}},
    "administrators": {"not_null": ["name", "email", "role"], "unique": ["email"]},
    "calendar_events": {"not_null": ["title", "date"],
                        "foreign_key": {"programme_id": "programmes", "parent_event_id": "calendar_events"}},
    "payments": {"foreign_key": {"student_id": "students"}},
    "support_tickets": {"foreign_key": {"student_id": "students"}},
}


def constraint_violations(tables: dict[str, DataFrame], rules: dict[str, dict] = RULES) -> DataFrame:
    """Rows breaking not-null, unique and foreign-key rules, one row per (table, row, rule).

    A null foreign key is no violation. Every row sharing a duplicated unique
    value is reported. All rules of a table are checked in one pass over it: a
    row collects a flag for each rule, then yields those it breaks. Tables that
    refer to the same parent share one list of its ids.
    """
    parts = []
    for table, rule in rules.items():
        flags = [F.when(F.col(col).isNull(), f"not_null:{col}") for col in rule.get("not_null", [])]
        rows = tables[table]
        for col in rule.get("unique", []):
            repeated = (tables[table].where(F.col(col).isNotNull()).groupBy(F.col(col).alias(f"_value_{col}"))
                        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n"))
            rows = rows.join(repeated, F.col(col) == F.col(f"_value_{col}"), "left")
            flags.append(F.when(F.col(f"_value_{col}").isNotNull(), f"unique:{col}"))
        for col, parent in rule.get("foreign_key", {}).items():
            ids = tables[parent].select(F.col("id").alias(f"_parent_{col}")).distinct()
            rows = rows.join(ids, F.col(col) == F.col(f"_parent_{col}"), "left")
            flags.append(F.when(F.col(col).isNotNull() & F.col(f"_parent_{col}").isNull(), f"foreign_key:{col}"))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                 F.explode(F.array_compact(F.array(*flags))).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def ticket_intake(tickets: DataFrame) -> DataFrame:
    """Open requests: the category must be known; priority and status get defaults."""
    ok = F.coalesce(F.col("category").isin(*TICKET_CATEGORIES), F.lit(False))
    return tickets.select(
        "id", ok.alias("accepted"),
        F.when(~ok, F.lit("invalid_category")).alias("reason"),
        F.coalesce("priority", F.lit("medium")).alias("priority"),
        F.coalesce("status", F.lit("open")).alias("status"))


def apply_ticket_updates(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates (ticket_id, seq, status, resolution, admin_id) to stored tickets.

    Status comes from the highest-seq update; resolution from the highest-seq
    update with a non-empty resolution; admin from the highest-seq update with
    a non-null, non-zero admin id. Each keeps its stored value otherwise.
    Updates for unknown tickets are ignored by the left join.
    """
    per = updates.groupBy(F.col("ticket_id").alias("id")).agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by(F.when((F.col("resolution").isNotNull()) & (F.col("resolution") != ""),
                        F.struct("resolution")), F.when(
            (F.col("resolution").isNotNull()) & (F.col("resolution") != ""), F.col("seq")))
        .alias("_res"),
        F.max_by(F.when(F.col("admin_id").isNotNull() & (F.col("admin_id") != 0),
                        F.struct("admin_id")), F.when(
            F.col("admin_id").isNotNull() & (F.col("admin_id") != 0), F.col("seq")))
        .alias("_adm"),
        F.lit(True).alias("_changed"))
    joined = tickets.join(per, "id", "left")
    changed = F.col("_changed").isNotNull()
    return joined.select(
        "id", F.when(changed, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_res.resolution"), F.col("resolution")).alias("resolution"),
        F.coalesce(F.col("_adm.admin_id"), F.col("admin_id")).alias("admin_id"),
        changed.alias("changed"))


def payment_intake(payments: DataFrame) -> DataFrame:
    """Positive amount and a known method; whole cents truncated toward zero."""
    reason = _first_reason(
        (F.col("amount").isNull() | (F.col("amount") <= 0), "invalid_amount"),
        (~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)),
         "invalid_method"))
    return payments.select("*", reason.alias("reason")).select(
        *payments.columns, F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), (F.col("amount") * 100).cast("bigint"))
        .alias("amount_cents"))


def process_refunds(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Refund requests (seq, payment_id, amount) against the ledger.

    In seq order per payment, first failure wins: negative amount; payment
    not completed (an accepted refund makes it refunded, so only the first
    eligible request of a payment is accepted); amount above the payment.
    Amount 0 means the full amount. Card payments refund to the card, the
    rest manually.
    """
    pays = payments.select(F.col("id").alias("payment_id"), F.col("amount").alias("_paid"),
                           F.col("status").alias("_pstatus"),
                           F.col("payment_method").alias("_method"))
    reqs = requests.dropDuplicates(["seq"]).join(pays, "payment_id", "left")
    negative = F.coalesce(F.col("amount") < 0, F.lit(False))
    not_completed = ~F.coalesce(F.col("_pstatus") == "completed", F.lit(False))
    too_large = F.coalesce(F.col("amount") > F.col("_paid"), F.lit(False))
    eligible = ~negative & ~not_completed & ~too_large
    first = (reqs.where(eligible).groupBy("payment_id")
             .agg(F.min("seq").alias("_first_seq")))
    decided = reqs.join(first, "payment_id", "left").withColumn("reason", _first_reason(
        (negative, "negative_amount"),
        (not_completed | (F.col("_first_seq") < F.col("seq")), "not_completed"),
        (too_large, "too_large")))
    ok = F.col("reason").isNull()
    return decided.select(
        "seq", "payment_id", ok.alias("accepted"), "reason",
        F.when(ok, F.when(F.col("amount") == 0, F.col("_paid")).otherwise(F.col("amount")))
        .cast("decimal(18,2)").alias("refund_amount"),
        F.when(ok, F.when(F.col("_method") == "card", "card").otherwise("manual")).alias("route"))


def refunded_ledger(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Payments with accepted refunds marked refunded."""
    done = refunds.where("accepted").select(F.col("payment_id").alias("id"),
                                            F.lit(True).alias("_refunded")).distinct()
    return (payments.join(done, "id", "left")
            .withColumn("status", F.when(F.col("_refunded"), F.lit("refunded"))
                        .otherwise(F.col("status")))
            .drop("_refunded"))


def add_programmes(programmes: DataFrame, requests: DataFrame, levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New programmes (seq, name, description, levels as comma-separated text).

    Returns the new programme rows (ids after the stored maximum, in seq
    order) and their level rows: the list split on commas, trimmed, blanks dropped.
    """
    ranked = rank_in_sequence(requests.dropDuplicates(["seq"]), "seq", "_rank")
    new = ranked.select(
        (F.lit(max_id(programmes)) + F.col("_rank")).alias("id"), "name", "description",
        F.col("requested_at").alias("created_at"), "levels")
    parts = new.select(F.col("id").alias("programme_id"), "created_at",
                       F.posexplode(F.split(F.coalesce("levels", F.lit("")), ",")))
    trimmed = (parts.select("programme_id", "created_at", "pos",
                            F.trim("col").alias("level_name"))
               .where(F.col("level_name") != ""))
    first_pos = trimmed.groupBy("programme_id", "level_name").agg(
        F.min("pos").alias("pos"), F.first("created_at").alias("created_at"))
    numbered = rank_in_groups(first_pos, "programme_id", "pos", "_rank")
    out_levels = numbered.select((F.lit(max_id(levels)) + F.col("_rank")).alias("id"), "programme_id",
                                 "level_name", "created_at")
    return new.drop("levels"), out_levels


def _append_with_ids(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Number a request batch after the current maximum id, in seq order."""
    ranked = rank_in_sequence(batch.dropDuplicates(["seq"]), "seq", "_rank")
    return ranked.withColumn("id", F.lit(max_id(current)) + F.col("_rank")).drop("_rank")


def append_uploads(documents: DataFrame, uploads: DataFrame) -> DataFrame:
    """New document rows for uploads (seq, student_id, document_type, file_path, uploaded_at):
    pending, no feedback, not yet verified."""
    rows = _append_with_ids(documents, uploads)
    return rows.select("id", "student_id", "document_type", "file_path",
                       F.lit("pending").alias("status"),
                       F.lit(None).cast("string").alias("admin_feedback"), "uploaded_at",
                       F.lit(None).cast("timestamp_ntz").alias("verified_at"),
                       F.lit(None).cast("bigint").alias("verified_by"))


def register_devices(devices: DataFrame, registrations: DataFrame) -> DataFrame:
    """New device rows for (seq, user_id, device_token, platform, registered_at)."""
    return _append_with_ids(devices, registrations).select(
        "id", "user_id", "device_token", "platform", "registered_at")


def append_audit(audit: DataFrame, rows: DataFrame, administrators: DataFrame) -> DataFrame:
    """Audit rows (seq, admin_id, action, description, timestamp) whose administrator exists."""
    known = rows.join(administrators.select(F.col("id").alias("admin_id")), "admin_id", "left_semi")
    return _append_with_ids(audit, known).select("id", "admin_id", "action", "description",
                                                 "timestamp")


def check_uploads(requests: DataFrame, administrators: DataFrame) -> DataFrame:
    """Waiting upload, device and audit requests with the ``reason`` why one is not stored (null when it is).

    Uploads need a type and a path, devices a token, audit rows an
    administrator who exists. Requests that have a stored id are done;
    redelivered copies count once.
    """
    waiting = requests.where("stored_id is null").dropDuplicates(["seq"])
    known = administrators.select(F.col("id").alias("admin_id"), F.lit(True).alias("_known")).distinct()
    kind = F.col("kind")
    reason = _first_reason(
        (~F.coalesce(kind.isin("document", "device", "audit"), F.lit(False)), "unknown_kind"),
        ((kind == "document") & (F.col("document_type").isNull() | F.col("file_path").isNull()), "missing_field"),
        ((kind == "device") & F.col("device_token").isNull(), "missing_field"),
        ((kind == "audit") & F.col("_known").isNull(), "unknown_administrator"))
    return waiting.join(known, "admin_id", "left").select(*requests.columns, reason.alias("reason"))


def review_audit(audit: DataFrame, checked: DataFrame) -> DataFrame:
    """New audit rows, one per valid review decision, numbered after the stored ones."""
    rows = _append_with_ids(audit, checked.where("reason is null"))
    return rows.select("id", "admin_id", F.concat(F.lit("document_"), F.col("status")).alias("action"),
                       F.concat(F.lit("document "), F.col("document_id").cast("string")).alias("description"),
                       F.col("decided_at").alias("timestamp"))
