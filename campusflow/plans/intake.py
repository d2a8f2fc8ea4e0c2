"""Intake and change-batch jobs: validate requests, write outcomes, snapshots and outboxes.

A job first writes its per-request outcomes once (cutting the lineage), then
derives every other output from that written table: rejected requests go to
quarantine with their reason, accepted changes go into a new snapshot of the
changed table, and notices go to the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.formats import EMAIL_PATTERN, PHONE_PATTERN, valid_email, valid_phone
from campusflow.operators import duplicates
from campusflow.operators import intake as I
from campusflow.operators import outbox as O
from campusflow.sources.store import RunOutputs, write_and_reload, write_parquet
from campusflow.sources.tables import Tables


def email_validity(spark: SparkSession, root: str) -> DataFrame:
    regs = Tables(spark, root).registrations.dropDuplicates(["seq"])
    return regs.select("seq", "email", valid_email(F.col("email")).alias("valid"))


def phone_validity(spark: SparkSession, root: str) -> DataFrame:
    regs = Tables(spark, root).registrations.dropDuplicates(["seq"])
    return regs.select("seq", "phone", valid_phone(F.col("phone")).alias("valid"))


def _registration_outcomes(spark: SparkSession, root: str, run: RunOutputs) -> DataFrame:
    t = Tables(spark, root)
    outcomes = I.registration_intake(t.registrations, t.students, t.programmes)
    return write_and_reload(outcomes, run.work("outcomes"))


def registration_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admit sign-ups; quarantine rejects, write the new students snapshot and welcome rows."""
    run = RunOutputs(spark, "registration_intake", out_dir)
    outcomes = _registration_outcomes(spark, root, run)
    write_parquet(outcomes.where(F.col("outcome") == "rejected"), run.quarantine())
    students = Tables(spark, root).students
    write_parquet(students.unionByName(I.admitted_students(outcomes)), run.snapshot("students"))
    write_parquet(O.welcome_messages(outcomes), run.batch("outbox_welcome"))
    return outcomes.select("seq", "outcome", "reason", "programme_id", "student_id")


def welcome_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Welcome outbox rows for accepted registrations, appended as one outbox batch."""
    run = RunOutputs(spark, "welcome_messages", out_dir)
    outcomes = _registration_outcomes(spark, root, run)
    return write_and_reload(O.welcome_messages(outcomes), run.batch("outbox_welcome"))


def student_direct_insert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert submissions checking only not-null and unique email; write the new snapshot."""
    run = RunOutputs(spark, "student_direct_insert", out_dir)
    t = Tables(spark, root)
    outcomes = write_and_reload(I.direct_insert(t.registrations, t.students), run.work("outcomes"))
    write_parquet(t.students.unionByName(I.admitted_students(outcomes)), run.snapshot("students"))
    return outcomes.select("seq", "outcome", "reason", "student_id")


def duplicate_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Students and sign-ups that share an email or phone, directly or through others, with the record to keep."""
    t = Tables(spark, root)
    return duplicates.duplicate_applicants(t.students, t.registrations, RunOutputs(spark, "duplicate_applicants"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ["students", "programmes", "programme_levels", "student_documents", "administrators",
             "calendar_events", "payments", "support_tickets"]
    return I.constraint_violations({n: getattr(t, n) for n in names})


def _checked_decisions(spark: SparkSession, root: str, run: RunOutputs) -> DataFrame:
    t = Tables(spark, root)
    checked = I.review_decisions(t.review_decisions, t.student_documents, t.students)
    return write_and_reload(checked, run.work("decisions"))


def document_review(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply review decisions as an upsert.

    Writes invalid decisions with their reason to quarantine, the new
    documents snapshot, one audit row and one student notice per valid
    decision; returns the new snapshot.
    """
    run = RunOutputs(spark, "document_review", out_dir)
    t = Tables(spark, root)
    checked = _checked_decisions(spark, root, run)
    write_parquet(checked.where(F.col("reason").isNotNull()), run.quarantine())
    valid = checked.where(F.col("reason").isNull())
    audit = valid.select(F.col("seq").alias("id"), "admin_id",
                         F.concat(F.lit("document_"), F.col("status")).alias("action"),
                         F.concat(F.lit("document "), F.col("document_id").cast("string"))
                         .alias("description"),
                         F.col("decided_at").alias("timestamp"))
    write_parquet(audit, run.batch("audit_logs"))
    write_parquet(O.review_notices(checked, t.students), run.batch("outbox_review"))
    return write_and_reload(I.apply_reviews(t.student_documents, checked),
                            run.snapshot("student_documents"))


def review_notices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    run = RunOutputs(spark, "review_notices", out_dir)
    checked = _checked_decisions(spark, root, run)
    notices = O.review_notices(checked, Tables(spark, root).students)
    return write_and_reload(notices, run.batch("outbox_review"))


def ticket_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check ticket categories and apply defaults; rejected tickets go to quarantine."""
    run = RunOutputs(spark, "ticket_intake", out_dir)
    tickets = Tables(spark, root).support_tickets
    checked = write_and_reload(I.ticket_intake(tickets), run.work("outcomes"))
    rejected = tickets.join(checked.where(~F.col("accepted")).select("id", "reason"), "id")
    write_parquet(rejected, run.quarantine())
    return checked


def payment_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accept ledger rows with positive amount and known method; quarantine the rest."""
    run = RunOutputs(spark, "payment_intake", out_dir)
    checked = write_and_reload(I.payment_intake(Tables(spark, root).payments),
                               run.work("outcomes"))
    write_parquet(checked.where("accepted").drop("accepted", "reason"), run.snapshot("ledger"))
    write_parquet(checked.where(~F.col("accepted")).drop("accepted", "amount_cents"),
                  run.quarantine())
    return checked.select("id", "accepted", "reason", "amount_cents")


def ticket_updates(spark: SparkSession, root: str, updates: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Apply a batch of ticket updates; write the new tickets snapshot."""
    run = RunOutputs(spark, "ticket_updates", out_dir)
    tickets = Tables(spark, root).support_tickets
    result = write_and_reload(I.apply_ticket_updates(tickets, updates), run.work("result"))
    snapshot = (tickets.drop("status", "resolution", "admin_id")
                .join(result.drop("changed"), "id").select(tickets.columns))
    write_parquet(snapshot, run.snapshot("support_tickets"))
    return result


def refund_processing(spark: SparkSession, root: str, requests: DataFrame,
                      out_dir: str | None = None) -> DataFrame:
    """Process refund requests; write the refunded ledger snapshot and one row per refund."""
    run = RunOutputs(spark, "refund_processing", out_dir)
    payments = Tables(spark, root).payments
    result = write_and_reload(I.process_refunds(payments, requests), run.work("result"))
    write_parquet(result.where("accepted"), run.batch("refunds"))
    write_parquet(I.refunded_ledger(payments, result), run.snapshot("payments"))
    return result


def programme_intake(spark: SparkSession, root: str, requests: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """Add programmes with their comma-separated levels; write both new snapshots.

    ``requests`` has seq, name, description, levels and requested_at.
    Returns the new level rows joined to their programme name.
    """
    run = RunOutputs(spark, "programme_intake", out_dir)
    t = Tables(spark, root)
    new, levels = I.add_programmes(t.programmes, requests, t.programme_levels)
    new = write_and_reload(new, run.work("programmes"))
    levels = write_and_reload(levels, run.work("levels"))
    write_parquet(t.programmes.unionByName(new), run.snapshot("programmes"))
    write_parquet(t.programme_levels.unionByName(levels), run.snapshot("programme_levels"))
    return levels.join(new.select(F.col("id").alias("programme_id"), "name"), "programme_id")


def _sql_rx(pattern: str) -> str:
    return pattern.replace("'", "''")



EMAIL_VALIDITY_SQL = f"""
SELECT seq, email, regexp_matches(email, '{_sql_rx(EMAIL_PATTERN)}') AS valid
FROM (SELECT DISTINCT seq, email FROM registrations)
"""

PHONE_VALIDITY_SQL = f"""
SELECT seq, phone, regexp_matches(phone, '{_sql_rx(PHONE_PATTERN)}') AS valid
FROM (SELECT DISTINCT seq, phone FROM registrations)
"""

REGISTRATION_INTAKE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM registrations),
c AS (
  SELECT s.*,
    CASE WHEN coalesce(name, '') = '' OR coalesce(email, '') = '' OR coalesce(phone, '') = ''
              OR coalesce(programme, '') = '' OR coalesce(level, '') = '' THEN 'missing_field'
         WHEN NOT regexp_matches(email, '{_sql_rx(EMAIL_PATTERN)}') THEN 'invalid_email'
         WHEN NOT regexp_matches(phone, '{_sql_rx(PHONE_PATTERN)}') THEN 'invalid_phone' END
      AS static,
    EXISTS (SELECT 1 FROM students st WHERE st.email = s.email) AS taken,
    (SELECT min(p.id) FROM programmes p WHERE p.name = s.programme) AS pid
  FROM s),
f AS (SELECT email, min(seq) AS first_seq FROM c
      WHERE static IS NULL AND NOT taken AND pid IS NOT NULL GROUP BY email),
d AS (
  SELECT c.seq, c.pid,
    coalesce(static, CASE WHEN taken OR f.first_seq < c.seq THEN 'email_taken' END,
             CASE WHEN pid IS NULL THEN 'unknown_programme' END) AS reason
  FROM c LEFT JOIN f ON f.email = c.email)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN pid END AS programme_id,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM students)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS student_id
FROM d
"""

STUDENT_DIRECT_INSERT_SQL = """
WITH s AS (SELECT DISTINCT * FROM registrations),
c AS (
  SELECT s.*, CASE WHEN name IS NULL OR email IS NULL THEN 'missing_field' END AS static,
         EXISTS (SELECT 1 FROM students st WHERE st.email = s.email) AS taken
  FROM s),
f AS (SELECT email, min(seq) AS first_seq FROM c WHERE static IS NULL AND NOT taken GROUP BY email),
d AS (
  SELECT c.seq, coalesce(static, CASE WHEN taken OR f.first_seq < c.seq THEN 'email_taken' END)
           AS reason
  FROM c LEFT JOIN f ON f.email = c.email)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM students)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS student_id
FROM d
"""


def _constraint_sql() -> str:
    nn = [("students", "name"), ("students", "email"), ("programmes", "name"),
          ("programme_levels", "level_name"), ("student_documents", "document_type"),
          ("student_documents", "file_path"), ("administrators", "name"),
          ("administrators", "email"), ("administrators", "role"),
          ("calendar_events", "title"), ("calendar_events", "date")]
    uq = [("students", "email"), ("administrators", "email")]
    fk = [("students", "programme_id", "programmes"),
          ("programme_levels", "programme_id", "programmes"),
          ("calendar_events", "programme_id", "programmes"),
          ("student_documents", "student_id", "students"),
          ("payments", "student_id", "students"),
          ("support_tickets", "student_id", "students"),
          ("student_documents", "verified_by", "administrators"),
          ("calendar_events", "parent_event_id", "calendar_events")]
    parts = [f"SELECT '{t}' AS table_name, id AS row_id, 'not_null:{c}' AS rule "
             f"FROM {t} WHERE {c} IS NULL" for t, c in nn]
    parts += [f"SELECT '{t}', id, 'unique:{c}' FROM {t} WHERE {c} IN "
              f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
              for t, c in uq]
    parts += [f"SELECT '{t}', id, 'foreign_key:{c}' FROM {t} x WHERE {c} IS NOT NULL AND NOT EXISTS "
              f"(SELECT 1 FROM {p} y WHERE y.id = x.{c})" for t, c, p in fk]
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

_VALID_DECISIONS = """
d AS (SELECT DISTINCT * FROM review_decisions),
c AS (
  SELECT d.*,
    CASE WHEN doc.id IS NULL THEN 'unknown_document'
         WHEN st.id IS NULL THEN 'orphan_document'
         WHEN d.status IS NULL OR d.status NOT IN ('pending', 'verified', 'rejected')
           THEN 'invalid_status' END AS reason
  FROM d LEFT JOIN student_documents doc ON doc.id = d.document_id
  LEFT JOIN students st ON st.id = doc.student_id),
w AS (SELECT * FROM c WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY seq DESC) = 1)
"""

DOCUMENT_REVIEW_SQL = f"""
WITH {_VALID_DECISIONS}
SELECT x.id, x.student_id, x.document_type, x.file_path,
       CASE WHEN w.seq IS NOT NULL THEN w.status ELSE x.status END AS status,
       CASE WHEN w.seq IS NOT NULL THEN w.feedback ELSE x.admin_feedback END AS admin_feedback,
       x.uploaded_at,
       CASE WHEN w.seq IS NOT NULL THEN w.decided_at ELSE x.verified_at END AS verified_at,
       CASE WHEN w.seq IS NOT NULL THEN w.admin_id ELSE x.verified_by END AS verified_by
FROM student_documents x LEFT JOIN w ON w.document_id = x.id
"""

TICKET_INTAKE_SQL = """
SELECT id, coalesce(category IN ('technical', 'academic', 'administrative', 'financial'), false)
         AS accepted,
       CASE WHEN NOT coalesce(category IN ('technical', 'academic', 'administrative', 'financial'),
                              false) THEN 'invalid_category' END AS reason,
       coalesce(priority, 'medium') AS priority, coalesce(status, 'open') AS status
FROM support_tickets
"""

PAYMENT_INTAKE_SQL = """
WITH c AS (
  SELECT id, amount,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
         WHEN payment_method IS NULL OR payment_method NOT IN ('card', 'bank_transfer', 'mobile_money')
           THEN 'invalid_method' END AS reason
  FROM payments)
SELECT id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN trunc(amount * 100)::BIGINT END AS amount_cents
FROM c
"""
