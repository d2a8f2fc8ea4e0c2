"""Queries over several tables for the registry's managers, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.functions.dates import DEFAULT_AS_OF
from campusflow.operators import overviews as O
from campusflow.operators.reports import DEFAULT_END, DEFAULT_START
from campusflow.sources.tables import Tables


def student_progress_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.student_progress(t.students, t.student_documents, t.payments, t.support_tickets)


def programme_performance_report(spark: SparkSession, root: str, start_date=DEFAULT_START,
                                 end_date=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return O.programme_performance(t.programmes, t.students, t.student_documents, t.payments, t.support_tickets,
                                   start_date, end_date)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return O.payment_disagreements(Tables(spark, root).payments)


def portal_sessions(spark: SparkSession, root: str) -> DataFrame:
    return O.portal_sessions(Tables(spark, root).access_log)


def cohort_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return O.cohorts(t.students, t.student_documents, t.payments, t.access_log, as_of)


STUDENT_PROGRESS_REPORT_SQL = """
WITH d AS (
  SELECT student_id, count(*) FILTER (status = 'verified') AS v, count(*) FILTER (status = 'pending') AS p,
         count(*) FILTER (status = 'rejected') AS r, max(uploaded_at) AS at
  FROM student_documents GROUP BY 1),
m AS (
  SELECT student_id, sum(amount) FILTER (status = 'completed') AS paid, sum(amount) FILTER (status = 'pending') AS due,
         max(created_at) AS at
  FROM payments GROUP BY 1),
t AS (
  SELECT student_id, count(*) FILTER (status IN ('open', 'in_progress')) AS n, max(created_at) AS at
  FROM support_tickets GROUP BY 1)
SELECT s.id AS student_id, s.name, s.programme_id, s.level, s.status, coalesce(d.v, 0) AS verified_documents,
       coalesce(d.p, 0) AS pending_documents, coalesce(d.r, 0) AS rejected_documents,
       coalesce(m.paid, 0)::DECIMAL(28,2) AS paid, coalesce(m.due, 0)::DECIMAL(28,2) AS due,
       coalesce(t.n, 0) AS open_tickets, greatest(d.at, m.at, t.at) AS last_activity
FROM students s LEFT JOIN d ON d.student_id = s.id LEFT JOIN m ON m.student_id = s.id LEFT JOIN t ON t.student_id = s.id
"""

PROGRAMME_PERFORMANCE_REPORT_SQL = """
WITH months AS (
  SELECT unnest(generate_series(DATE '2023-09-01', DATE '2024-08-01', INTERVAL 1 MONTH))::DATE AS month),
s AS (
  SELECT programme_id, date_trunc('month', created_at)::DATE AS month, count(*) AS n
  FROM students WHERE created_at >= '2023-09-01' AND created_at < '2024-09-01' GROUP BY 1, 2),
d AS (
  SELECT s.programme_id, date_trunc('month', uploaded_at)::DATE AS month, count(*) AS n,
         count(*) FILTER (c.status = 'verified') AS v
  FROM student_documents c JOIN students s ON s.id = c.student_id
  WHERE uploaded_at >= '2023-09-01' AND uploaded_at < '2024-09-01' GROUP BY 1, 2),
m AS (
  SELECT s.programme_id, date_trunc('month', c.created_at)::DATE AS month, sum(amount) AS n
  FROM payments c JOIN students s ON s.id = c.student_id
  WHERE c.status = 'completed' AND c.created_at >= '2023-09-01' AND c.created_at < '2024-09-01' GROUP BY 1, 2),
t AS (
  SELECT s.programme_id, date_trunc('month', c.created_at)::DATE AS month, count(*) AS n
  FROM support_tickets c JOIN students s ON s.id = c.student_id
  WHERE c.created_at >= '2023-09-01' AND c.created_at < '2024-09-01' GROUP BY 1, 2)
SELECT p.id AS programme_id, months.month, p.name AS programme_name, coalesce(s.n, 0) AS new_students,
       coalesce(d.n, 0) AS uploaded_documents, coalesce(d.v, 0) AS verified_documents,
       coalesce(m.n, 0)::DECIMAL(28,2) AS revenue, coalesce(t.n, 0) AS tickets
FROM programmes p CROSS JOIN months
LEFT JOIN s ON s.programme_id = p.id AND s.month = months.month
LEFT JOIN d ON d.programme_id = p.id AND d.month = months.month
LEFT JOIN m ON m.programme_id = p.id AND m.month = months.month
LEFT JOIN t ON t.programme_id = p.id AND t.month = months.month
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(processor_response) THEN coalesce(
           lower(processor_response->>'$.message') = 'approved', false)
           OR coalesce(lower(processor_response->>'$.status') = 'approved', false) ELSE false END AS approved
  FROM payments),
f AS (
  SELECT *, CASE WHEN approved AND status IN ('pending', 'failed') THEN 'not_booked'
                 WHEN NOT approved AND status IN ('completed', 'refunded') THEN 'not_confirmed' END AS finding
  FROM p)
SELECT id AS payment_id, student_id, transaction_id, payment_method, status, amount, finding
FROM f WHERE finding IS NOT NULL
"""

PORTAL_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM access_log WHERE ip IS NOT NULL),
s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts, id) < INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM r),
n AS (SELECT *, sum(opens) OVER (PARTITION BY ip, user_agent ORDER BY ts, id) AS visit FROM s)
SELECT ip, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT path) AS pages, count(*) FILTER (path = '/login' AND NOT success) AS failed_logins,
       last(username ORDER BY ts, id) FILTER (path = '/login' AND success AND username IS NOT NULL) AS username
FROM n GROUP BY ip, user_agent, visit
"""

COHORT_REPORT_SQL = """
WITH s AS (
  SELECT id, email, date_trunc('month', created_at)::DATE AS cohort_month FROM students WHERE created_at < '2024-09-01'),
v AS (SELECT student_id, min(verified_at) AS at FROM student_documents WHERE status = 'verified' GROUP BY 1),
p AS (SELECT student_id, min(created_at) AS at FROM payments WHERE status = 'completed' GROUP BY 1),
l AS (SELECT DISTINCT username, date_trunc('month', ts)::DATE AS month FROM access_log WHERE path = '/login' AND success),
g AS (SELECT *, unnest(generate_series(cohort_month, DATE '2024-08-01', INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT cohort_month, g.month, count(*) AS students,
       count(*) FILTER (v.at < g.month + INTERVAL 1 MONTH) AS verified_students,
       count(*) FILTER (p.at < g.month + INTERVAL 1 MONTH) AS paid_students, count(l.username) AS active_students
FROM g LEFT JOIN v ON v.student_id = g.id LEFT JOIN p ON p.student_id = g.id
LEFT JOIN l ON l.username = g.email AND l.month = g.month
GROUP BY 1, 2
"""
