"""Dashboard and analytics queries: counts, rates, growth, turnaround, forecasts.

Each query scans only the tables it needs; the SQL constants state the same
results for cross-checking in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import DEFAULT_AS_OF
from campusflow.operators import metrics as M
from campusflow.sources.tables import Tables


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.dashboard_kpis(t.students, t.student_documents, t.programmes)


def student_count(spark: SparkSession, root: str) -> DataFrame:
    return M.student_count(Tables(spark, root).students)


def documents_per_status(spark: SparkSession, root: str) -> DataFrame:
    return M.documents_per_status(Tables(spark, root).student_documents)


def payment_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.payment_status_counts(Tables(spark, root).payments)


def students_per_programme(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.students_per_programme(t.programmes, t.students)


def programme_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.programme_popularity(t.programmes, t.students)


def top_programmes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return M.top_programmes(programme_popularity(spark, root), k)


def student_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.student_metrics(Tables(spark, root).students, as_of)


def retention_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.retention_rate(Tables(spark, root).students, as_of)


def verification_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.verification_rate(Tables(spark, root).student_documents, as_of)


def document_turnaround_by_status(spark: SparkSession, root: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.document_turnaround_by_status(Tables(spark, root).student_documents, as_of)


def document_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.document_summary(document_turnaround_by_status(spark, root, as_of))


def registration_growth(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.registration_growth(Tables(spark, root).students, as_of)


def programme_growth(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return M.programme_growth(t.programmes, t.students, as_of)


def daily_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_enrolments(Tables(spark, root).students).orderBy("date")


def enrolment_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    return M.enrolment_forecast(M.daily_enrolments(Tables(spark, root).students), horizon)


def programme_enrolment_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    students = Tables(spark, root).students
    daily = (students.where(F.col("created_at").isNotNull())
             .groupBy("programme_id", F.to_date("created_at").alias("date"))
             .agg(F.count(F.lit(1)).alias("count")))
    return M.enrolment_forecast(daily, horizon, by="programme_id")


def pending_payment_reminders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.pending_payment_reminders(t.payments, t.students)


def metric_bundle(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                  names: list[str] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return M.metric_bundle(t.students, t.student_documents, t.programmes, t.payments,
                           as_of, names)


_M = "TIMESTAMP '2024-09-01'"

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM students WHERE status = 'active')::BIGINT AS active_students,
       (SELECT count(*) FROM student_documents WHERE status = 'pending')::BIGINT AS pending_documents,
       (SELECT count(*) FROM programmes)::BIGINT AS total_programmes
"""

STUDENT_COUNT_SQL = "SELECT count(*)::BIGINT AS total_students FROM students"

DOCUMENTS_PER_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS count FROM student_documents GROUP BY status
"""

PAYMENT_STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM payments GROUP BY status
"""

STUDENTS_PER_PROGRAMME_SQL = """
SELECT p.id, p.name, count(s.id)::BIGINT AS student_count
FROM programmes p LEFT JOIN students s ON s.programme_id = p.id
GROUP BY p.id, p.name
"""

PROGRAMME_POPULARITY_SQL = """
SELECT p.id, p.name, count(s.id)::BIGINT AS student_count,
       coalesce(avg(CASE WHEN s.status = 'active' THEN 1.0 ELSE 0.0 END), 0.0)::DOUBLE
         AS retention_rate
FROM programmes p LEFT JOIN students s ON s.programme_id = p.id
GROUP BY p.id, p.name
"""

TOP_PROGRAMMES_SQL = f"""
SELECT row_number() OVER (ORDER BY student_count DESC, id)::INTEGER AS rank, *
FROM ({PROGRAMME_POPULARITY_SQL}) ORDER BY student_count DESC, id LIMIT 3
"""

STUDENT_METRICS_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'active')::BIGINT AS active_students,
       count(*) FILTER (WHERE created_at >= {_M} - INTERVAL 30 DAY)::BIGINT AS new_registrations
FROM students
"""

RETENTION_RATE_SQL = f"""
SELECT count(*)::BIGINT AS cohort_size,
       count(*) FILTER (WHERE status = 'active')::BIGINT AS active_in_cohort,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status = 'active'))::DOUBLE / count(*) END
         AS retention_rate
FROM students WHERE created_at < {_M} - INTERVAL 30 DAY
"""

VERIFICATION_RATE_SQL = f"""
SELECT count(*)::BIGINT AS recent_documents,
       count(*) FILTER (WHERE status = 'verified')::BIGINT AS verified_documents,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status = 'verified'))::DOUBLE / count(*) END
         AS verification_rate
FROM student_documents WHERE uploaded_at >= {_M} - INTERVAL 7 DAY
"""

DOCUMENT_TURNAROUND_BY_STATUS_SQL = f"""
SELECT status, count(*)::BIGINT AS count,
       avg(date_diff('microsecond', uploaded_at, coalesce(verified_at, {_M})) / 86400000000.0)::DOUBLE
         AS avg_days
FROM student_documents GROUP BY status
"""

DOCUMENT_SUMMARY_SQL = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS total_documents,
       coalesce(sum(count) FILTER (WHERE status = 'pending'), 0)::BIGINT AS pending_documents,
       avg(avg_days)::DOUBLE AS avg_processing_days
FROM ({DOCUMENT_TURNAROUND_BY_STATUS_SQL})
"""

REGISTRATION_GROWTH_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE created_at >= {_M} - INTERVAL 30 DAY AND created_at < {_M})::BIGINT
           AS recent,
         count(*) FILTER (WHERE created_at >= {_M} - INTERVAL 60 DAY
                          AND created_at < {_M} - INTERVAL 30 DAY)::BIGINT AS previous
  FROM students)
SELECT recent, previous,
       CASE WHEN previous <> 0 THEN (recent - previous)::DOUBLE / previous END AS growth_rate
FROM c
"""

PROGRAMME_GROWTH_SQL = f"""
WITH c AS (
  SELECT p.id AS programme_id,
         count(s.id) FILTER (WHERE s.created_at >= {_M} - INTERVAL 30 DAY
                             AND s.created_at < {_M})::BIGINT AS recent,
         count(s.id) FILTER (WHERE s.created_at >= {_M} - INTERVAL 60 DAY
                             AND s.created_at < {_M} - INTERVAL 30 DAY)::BIGINT AS previous
  FROM programmes p LEFT JOIN students s ON s.programme_id = p.id GROUP BY p.id)
SELECT programme_id, recent, previous,
       CASE WHEN previous <> 0 THEN (recent - previous)::DOUBLE / previous END AS growth_rate
FROM c
"""

DAILY_ENROLMENTS_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*)::BIGINT AS count
FROM students WHERE created_at IS NOT NULL GROUP BY 1
"""


def _forecast_sql(by: str | None) -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    group = f"GROUP BY {by}" if by else ""
    daily = (f"SELECT {by}, CAST(created_at AS DATE) AS date, count(*) AS count FROM students "
             f"WHERE created_at IS NOT NULL GROUP BY 1, 2" if by else DAILY_ENROLMENTS_SQL)
    return f"""
WITH d AS ({daily}),
s AS (SELECT {key}date, count::DOUBLE AS y,
             date_diff('day', min(date) OVER ({part}), date)::DOUBLE AS x FROM d),
f AS (SELECT {key}coalesce(regr_slope(y, x), 0.0) AS slope,
             coalesce(regr_intercept(y, x), avg(y)) AS intercept,
             CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared,
             max(x) AS x_last, max(date) AS last_date
      FROM s {group})
SELECT {key}CAST(last_date + h * INTERVAL 1 DAY AS DATE) AS date,
       slope * (x_last + h) + intercept AS predicted, slope, intercept, r_squared,
       CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS trend
FROM f, range(1, 31) t(h) WHERE last_date IS NOT NULL
"""


ENROLMENT_FORECAST_SQL = _forecast_sql(None)
PROGRAMME_ENROLMENT_FORECAST_SQL = _forecast_sql("programme_id")

PENDING_PAYMENT_REMINDERS_SQL = """
SELECT p.student_id, s.email, count(*)::BIGINT AS pending_count,
       coalesce(sum(p.amount), 0)::DECIMAL(28,2) AS pending_total, min(p.created_at) AS oldest_pending
FROM payments p LEFT JOIN students s ON s.id = p.student_id
WHERE p.status = 'pending' AND p.student_id IS NOT NULL
GROUP BY p.student_id, s.email
"""

METRIC_BUNDLE_SQL = f"""
SELECT 'total_students' AS metric, (SELECT count(*) FROM students)::DOUBLE AS value
UNION ALL SELECT 'active_students', active_students::DOUBLE FROM ({STUDENT_METRICS_SQL})
UNION ALL SELECT 'new_registrations', new_registrations::DOUBLE FROM ({STUDENT_METRICS_SQL})
UNION ALL SELECT 'retention_rate', retention_rate FROM ({RETENTION_RATE_SQL})
UNION ALL SELECT 'verification_rate', verification_rate FROM ({VERIFICATION_RATE_SQL})
UNION ALL SELECT 'pending_documents', pending_documents::DOUBLE FROM ({DOCUMENT_SUMMARY_SQL})
UNION ALL SELECT 'avg_processing_days', avg_processing_days FROM ({DOCUMENT_SUMMARY_SQL})
UNION ALL SELECT 'total_programmes', (SELECT count(*) FROM programmes)::DOUBLE
UNION ALL SELECT 'payment_status:' || coalesce(status, 'null'), count(*)::DOUBLE
FROM payments GROUP BY status
"""


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids shared by several payments (retries), for reconciliation."""
    return M.duplicate_transactions(Tables(spark, root).payments)


DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS payments, min(id) AS first_payment_id,
       max(id) AS last_payment_id, count(DISTINCT status)::BIGINT AS statuses,
       count(DISTINCT student_id)::BIGINT AS students,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM payments WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""
