"""Roster, queue, catalogue, lookup and audience queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import directory as D
from campusflow.operators.profiles import profile_versions
from campusflow.session import new_run_dir
from campusflow.sources.store import write_csv
from campusflow.sources.tables import Tables


def roster_search(spark: SparkSession, root: str, term: str | None = None,
                  programme: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return D.roster(t.students, t.programmes, t.student_documents, term, programme)


def roster_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole roster as one CSV dataset with a header; return the rows written, newest first."""
    rows = roster_search(spark, root)
    write_csv(rows, out_dir or new_run_dir(spark, "roster_export"))
    return rows


def review_queue(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return D.review_queue(t.student_documents, t.students, t.programmes, status)


def programme_catalogue(spark: SparkSession, root: str, programme_id=None) -> DataFrame:
    t = Tables(spark, root)
    return D.programme_catalogue(t.programmes, t.students, t.programme_levels, programme_id)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile_versions(t.students, t.app_updates)


def programme_names(spark: SparkSession, root: str) -> DataFrame:
    return D.programme_names(Tables(spark, root).programmes)


def recent_admin_activity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return D.recent_admin_activity(Tables(spark, root).review_decisions, k)


def upcoming_events_per_student(spark: SparkSession, root: str, as_of="2024-06-01 00:00:00",
                                k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return D.upcoming_events_per_student(t.students, t.calendar_events, as_of, k)


def student_documents_newest(spark: SparkSession, root: str) -> DataFrame:
    return D.documents_newest_first(Tables(spark, root).student_documents)


def file_version_history(spark: SparkSession, root: str) -> DataFrame:
    return D.version_history(Tables(spark, root).student_documents)


def registration_email_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = t.registrations.where(F.col("email").isNotNull()).select("email").distinct()
    return D.email_lookup(keys, t.students)


def mail_audience(spark: SparkSession, root: str, programme_id=None, level=None) -> DataFrame:
    return D.mail_audience(Tables(spark, root).students, programme_id, level)


def push_audience(spark: SparkSession, root: str, recipient_type: str = "all",
                  value=None) -> DataFrame:
    return D.push_audience(Tables(spark, root).students, recipient_type, value)


def status_badges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.status_badges(t.students, t.student_documents)


def login_user_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.login_user_resolution(t.access_log, t.administrators, t.students)


def _student_badge_sql(col: str) -> str:
    return (f"(CASE WHEN {col} = 'active' THEN '🟢 ' WHEN {col} = 'inactive' THEN '🔴 ' "
            f"WHEN {col} = 'suspended' THEN '🟡 ' ELSE '⚪ ' END || coalesce({col}, 'None'))")


def _document_badge_sql(col: str) -> str:
    # Title case: upper-case a letter that starts the text or follows a non-letter.
    titled = (f"list_reduce(list_transform(string_split(lower(coalesce({col}, 'None')), ''), "
              f"lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches("
              f"string_split(lower(coalesce({col}, 'None')), '')[i - 1], '^\\p{{L}}$') "
              f"THEN upper(c) ELSE c END), lambda a, b: a || b)")
    return (f"(CASE WHEN {col} = 'pending' THEN '🟡 ' WHEN {col} = 'verified' THEN '🟢 ' "
            f"WHEN {col} = 'rejected' THEN '🔴 ' ELSE '⚪ ' END || {titled})")


ROSTER_SEARCH_SQL = f"""
SELECT s.id, s.name, s.email, s.phone, p.name AS programme, s.level,
       {_student_badge_sql('s.status')} AS status,
       strftime(s.created_at, '%Y-%m-%d') AS created_at,
       (SELECT count(*) FROM student_documents d
         WHERE d.student_id = s.id AND d.status = 'pending')::BIGINT AS pending_documents
FROM students s LEFT JOIN programmes p ON p.id = s.programme_id
"""

ROSTER_EXPORT_SQL = ROSTER_SEARCH_SQL

REVIEW_QUEUE_SQL = f"""
SELECT d.id, d.document_type, d.file_path, d.status, d.admin_feedback,
       strftime(d.uploaded_at, '%Y-%m-%d %H:%M') AS uploaded_at,
       s.name AS student_name, s.email AS student_email, p.name AS programme_name,
       {_document_badge_sql('d.status')} AS status_badge
FROM student_documents d JOIN students s ON s.id = d.student_id
LEFT JOIN programmes p ON p.id = s.programme_id
"""

PROGRAMME_CATALOGUE_SQL = """
SELECT p.id, p.name, p.description,
       (SELECT count(DISTINCT s.id) FROM students s WHERE s.programme_id = p.id)::BIGINT
         AS total_students,
       coalesce((SELECT list(DISTINCT l.level_name ORDER BY l.level_name)
                   FROM programme_levels l WHERE l.programme_id = p.id), []) AS levels
FROM programmes p
"""

PROGRAMME_NAMES_SQL = "SELECT id, name FROM programmes"

RECENT_ADMIN_ACTIVITY_SQL = """
SELECT seq, admin_id, 'document_' || coalesce(status, 'null') AS action,
       'document ' || document_id::VARCHAR AS description, decided_at AS timestamp
FROM (SELECT DISTINCT * FROM review_decisions)
ORDER BY decided_at DESC NULLS LAST, seq LIMIT 10
"""

UPCOMING_EVENTS_PER_STUDENT_SQL = """
WITH e AS (
  SELECT programme_id, id AS event_id, title, description, date,
         row_number() OVER (PARTITION BY programme_id ORDER BY date, id)::INTEGER AS rank
  FROM calendar_events
  WHERE programme_id IS NOT NULL AND date >= TIMESTAMP '2024-06-01')
SELECT s.id AS student_id, e.event_id, e.rank, e.title, e.description, e.date
FROM students s JOIN e ON e.programme_id = s.programme_id
WHERE e.rank <= 10
"""

STUDENT_DOCUMENTS_NEWEST_SQL = """
SELECT student_id, id,
       row_number() OVER (PARTITION BY student_id ORDER BY uploaded_at DESC NULLS LAST, id)::INTEGER
         AS rank,
       document_type, status, admin_feedback, uploaded_at
FROM student_documents WHERE student_id IS NOT NULL
"""

FILE_VERSION_HISTORY_SQL = """
SELECT id, student_id, document_type,
       row_number() OVER w::INTEGER AS version,
       row_number() OVER w = count(*) OVER (PARTITION BY student_id, document_type) AS is_latest,
       uploaded_at, file_path
FROM student_documents WHERE student_id IS NOT NULL
WINDOW w AS (PARTITION BY student_id, document_type ORDER BY uploaded_at ASC NULLS LAST, id)
"""

REGISTRATION_EMAIL_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT email FROM registrations WHERE email IS NOT NULL),
h AS (SELECT email, min(id) AS id FROM students GROUP BY email)
SELECT k.email, h.id IS NOT NULL AS found, h.id AS student_id, s.name
FROM k LEFT JOIN h ON h.email = k.email LEFT JOIN students s ON s.id = h.id
"""

MAIL_AUDIENCE_SQL = "SELECT id AS student_id, email FROM students"

PUSH_AUDIENCE_SQL = "SELECT id AS student_id FROM students WHERE status = 'active'"

STATUS_BADGES_SQL = f"""
SELECT 'student' AS kind, status, {_student_badge_sql('status')} AS badge, count(*)::BIGINT AS count
FROM students GROUP BY status
UNION ALL
SELECT 'document', status, {_document_badge_sql('status')}, count(*)::BIGINT
FROM student_documents GROUP BY status
"""

LOGIN_USER_RESOLUTION_SQL = """
WITH a AS (SELECT DISTINCT id, username, success FROM access_log
           WHERE path = '/login' AND username IS NOT NULL),
n AS (SELECT username, count(*)::BIGINT AS attempts,
             count(*) FILTER (WHERE success = false)::BIGINT AS failures FROM a GROUP BY username),
ad AS (SELECT email, min(id) AS id FROM administrators GROUP BY email),
st AS (SELECT email, min(id) AS id FROM students GROUP BY email)
SELECT n.username,
       CASE WHEN ad.id IS NOT NULL THEN 'admin' WHEN st.id IS NOT NULL THEN 'student'
            ELSE 'unknown' END AS user_type,
       coalesce(ad.id, st.id) AS user_id,
       CASE WHEN ad.id IS NOT NULL THEN (SELECT name FROM administrators x WHERE x.id = ad.id)
            ELSE (SELECT name FROM students y WHERE y.id = st.id) END AS user_name,
       n.attempts, n.failures
FROM n LEFT JOIN ad ON ad.email = n.username LEFT JOIN st ON st.email = n.username
"""


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Workload and verdict mix per reviewer over all review decisions."""
    t = Tables(spark, root)
    return D.reviewer_workload(t.review_decisions, t.student_documents, t.administrators)


REVIEWER_WORKLOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM review_decisions),
p AS (
  SELECT d.admin_id, count(*)::BIGINT AS decisions,
         count(*) FILTER (WHERE d.status = 'verified')::BIGINT AS verified,
         count(*) FILTER (WHERE d.status = 'rejected')::BIGINT AS rejected,
         count(DISTINCT d.document_id)::BIGINT AS documents,
         avg(date_diff('microsecond', x.uploaded_at, d.decided_at) / 3.6e9) AS avg_hours_to_decision,
         min(d.decided_at) AS first_decision, max(d.decided_at) AS last_decision
  FROM d LEFT JOIN student_documents x ON x.id = d.document_id
  GROUP BY d.admin_id)
SELECT p.admin_id, a.name, a.role, p.decisions, p.verified, p.rejected,
       p.verified::DOUBLE / p.decisions AS verified_share, p.documents, p.avg_hours_to_decision,
       p.first_decision, p.last_decision
FROM p LEFT JOIN administrators a ON a.id = p.admin_id
"""

PROFILE_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, changed_at, id, field, {'value': value} AS edit FROM app_updates
  WHERE kind = 'profile' AND changed_at IS NOT NULL AND field IN ('name', 'email', 'phone', 'level')),
m AS (
  SELECT id AS student_id, NULL::TIMESTAMP AS since FROM students
  UNION SELECT user_id, changed_at FROM e WHERE user_id IN (SELECT id FROM students)),
l AS (
  SELECT student_id, since, last(edit ORDER BY changed_at, e.id) FILTER (field = 'name') AS name,
         last(edit ORDER BY changed_at, e.id) FILTER (field = 'email') AS email,
         last(edit ORDER BY changed_at, e.id) FILTER (field = 'phone') AS phone,
         last(edit ORDER BY changed_at, e.id) FILTER (field = 'level') AS level
  FROM m LEFT JOIN e ON e.user_id = m.student_id AND e.changed_at <= m.since GROUP BY 1, 2),
v AS (
  SELECT student_id, since, CASE WHEN l.name IS NULL THEN s.name ELSE l.name.value END AS name,
         CASE WHEN l.email IS NULL THEN s.email ELSE l.email.value END AS email,
         CASE WHEN l.phone IS NULL THEN s.phone ELSE l.phone.value END AS phone,
         CASE WHEN l.level IS NULL THEN s.level ELSE l.level.value END AS level
  FROM l JOIN students s ON s.id = l.student_id),
c AS (
  SELECT *, lag([name, email, phone, level]) OVER (PARTITION BY student_id ORDER BY since NULLS FIRST) AS before FROM v
  QUALIFY before IS DISTINCT FROM [name, email, phone, level])
SELECT student_id, row_number() OVER w AS version, since AS valid_from, lead(since) OVER w AS valid_to, name, email, phone, level
FROM c WINDOW w AS (PARTITION BY student_id ORDER BY since NULLS FIRST)
"""
