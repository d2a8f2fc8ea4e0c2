"""Dashboard counts, cohort rates, growth, document turnaround and trend forecasts.

Metrics that share a table are computed in one pass of conditional counts,
and one-row results from different tables are combined by union and a final
sum rather than by joining one-row frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.dates import DEFAULT_AS_OF, fractional_days, midnight, ts_lit


def _cutoff(as_of, days: int) -> dt.datetime:
    return midnight(as_of) - dt.timedelta(days=days)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _one_row_sum(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Sum one-row partial frames, each filling some columns and zero elsewhere."""
    filled = [p.select([F.col(c) if c in p.columns else F.lit(0).cast("bigint").alias(c)
                        for c in columns]) for p in parts]
    union = filled[0]
    for part in filled[1:]:
        union = union.unionByName(part)
    return union.agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def dashboard_kpis(students: DataFrame, documents: DataFrame, programmes: DataFrame) -> DataFrame:
    """Active students (exact 'active'), pending documents (orphans too), all programmes."""
    return _one_row_sum([
        students.agg(F.count_if(F.col("status") == "active").alias("active_students")),
        documents.agg(F.count_if(F.col("status") == "pending").alias("pending_documents")),
        programmes.agg(F.count(F.lit(1)).alias("total_programmes")),
    ], ["active_students", "pending_documents", "total_programmes"])


def student_count(students: DataFrame) -> DataFrame:
    return students.agg(F.count(F.lit(1)).alias("total_students"))


def documents_per_status(documents: DataFrame) -> DataFrame:
    return documents.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def payment_status_counts(payments: DataFrame) -> DataFrame:
    return payments.groupBy("status").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))


def _students_by_programme(students: DataFrame) -> DataFrame:
    """Per programme id: students and active students. Pre-aggregated before any join."""
    return (students.where(F.col("programme_id").isNotNull())
            .groupBy("programme_id")
            .agg(F.count(F.lit(1)).alias("student_count"),
                 F.count_if(F.col("status") == "active").alias("active_count")))


def students_per_programme(programmes: DataFrame, students: DataFrame) -> DataFrame:
    counts = _students_by_programme(students)
    return (programmes.join(counts, programmes.id == counts.programme_id, "left")
            .select("id", "name", F.coalesce("student_count", F.lit(0)).alias("student_count")))


def programme_popularity(programmes: DataFrame, students: DataFrame) -> DataFrame:
    """Student count and active share per programme; an empty programme scores 0.0."""
    counts = _students_by_programme(students)
    n = F.coalesce(F.col("student_count"), F.lit(0))
    return (programmes.join(counts, programmes.id == counts.programme_id, "left")
            .select("id", "name", n.alias("student_count"),
                    F.coalesce(_ratio(F.col("active_count"), n), F.lit(0.0))
                    .alias("retention_rate")))


def top_programmes(popularity: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest programmes, ties to the lower id; a top-k report."""
    ranked = popularity.orderBy(F.desc("student_count"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("student_count"), F.asc("id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "id", "name",
                         "student_count", "retention_rate")


def student_metrics(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active students and registrations since midnight 30 days before ``as_of``."""
    cutoff = ts_lit(_cutoff(as_of, 30))
    return students.agg(
        F.count_if(F.col("status") == "active").alias("active_students"),
        F.count_if(F.col("created_at") >= cutoff).alias("new_registrations"))


def retention_rate(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active share of the cohort created before the 30-day cutoff (null if empty)."""
    cohort = students.where(F.col("created_at") < ts_lit(_cutoff(as_of, 30)))
    stats = cohort.agg(F.count(F.lit(1)).alias("cohort_size"),
                       F.count_if(F.col("status") == "active").alias("active_in_cohort"))
    return stats.select("cohort_size", "active_in_cohort",
                        _ratio(F.col("active_in_cohort"), F.col("cohort_size"))
                        .alias("retention_rate"))


def verification_rate(documents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Verified share of documents uploaded since midnight 7 days before ``as_of``."""
    recent = documents.where(F.col("uploaded_at") >= ts_lit(_cutoff(as_of, 7)))
    stats = recent.agg(F.count(F.lit(1)).alias("recent_documents"),
                       F.count_if(F.col("status") == "verified").alias("verified_documents"))
    return stats.select("recent_documents", "verified_documents",
                        _ratio(F.col("verified_documents"), F.col("recent_documents"))
                        .alias("verification_rate"))


def document_turnaround_by_status(documents: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per status: count and mean fractional days from upload to verification (or ``as_of``)."""
    end = F.coalesce(F.col("verified_at"), ts_lit(as_of))
    return documents.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(fractional_days(F.col("uploaded_at"), end)).alias("avg_days"))


def document_summary(turnaround: DataFrame) -> DataFrame:
    """Total, pending, and the plain mean of the per-status means (each status weighs 1)."""
    return turnaround.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_documents"),
        F.coalesce(F.sum(F.when(F.col("status") == "pending", F.col("count"))), F.lit(0))
        .cast("bigint").alias("pending_documents"),
        F.avg("avg_days").alias("avg_processing_days"))


def _growth_counts(students: DataFrame, as_of) -> tuple[Column, Column]:
    m = midnight(as_of)
    lo60, lo30, hi = (ts_lit(m - dt.timedelta(days=60)), ts_lit(m - dt.timedelta(days=30)),
                      ts_lit(m))
    ts = F.col("created_at")
    return (F.count_if((ts >= lo30) & (ts < hi)).alias("recent"),
            F.count_if((ts >= lo60) & (ts < lo30)).alias("previous"))


def _growth_rate() -> Column:
    return _ratio(F.col("recent") - F.col("previous"), F.col("previous")).alias("growth_rate")


def registration_growth(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registrations in the last 30 days against the previous 30, before midnight of ``as_of``."""
    return students.agg(*_growth_counts(students, as_of)).select("recent", "previous",
                                                                 _growth_rate())


def programme_growth(programmes: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    per = (students.where(F.col("programme_id").isNotNull())
           .groupBy("programme_id").agg(*_growth_counts(students, as_of)))
    joined = programmes.select(F.col("id").alias("programme_id")).join(per, "programme_id", "left")
    return joined.select("programme_id",
                         F.coalesce("recent", F.lit(0)).alias("recent"),
                         F.coalesce("previous", F.lit(0)).alias("previous")).select(
        "programme_id", "recent", "previous", _growth_rate())


def daily_enrolments(students: DataFrame) -> DataFrame:
    """Students created per calendar day; days without any are absent."""
    return (students.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


def enrolment_forecast(daily: DataFrame, horizon: int = 30, by: str | None = None) -> DataFrame:
    """Least-squares line of daily count on days since the first day, extended ``horizon`` days.

    The daily series holds one row per calendar day (per group), so it is
    small; the fit uses Spark's regression aggregates. With a single day the
    slope is 0 and the intercept is that day's count. R squared is null when
    the counts do not vary. Empty days are not filled with zeros.
    """
    keys = [by] if by else []
    first = F.min("date").over(Window.partitionBy(*[F.col(k) for k in keys]) if keys
                               else Window.partitionBy(F.lit(0)))
    series = daily.select(*keys, "date", F.col("count").cast("double").alias("y"),
                          F.datediff("date", first).cast("double").alias("x"))
    fit = series.groupBy(*keys).agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"),
        F.when(F.var_pop("y") > 0, F.regr_r2("y", "x")).alias("r_squared"),
        F.max("x").alias("x_last"),
        F.max("date").alias("last_date"))
    steps = fit.where(F.col("last_date").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        *keys,
        F.date_add("last_date", F.col("h")).alias("date"),
        (F.col("slope") * (F.col("x_last") + F.col("h")) + F.col("intercept")).alias("predicted"),
        "slope", "intercept", "r_squared",
        F.when(F.col("slope") > 0, "increasing").otherwise("decreasing").alias("trend"))


def pending_payment_reminders(payments: DataFrame, students: DataFrame) -> DataFrame:
    """Per student owing pending payments: count, exact total, oldest date and email."""
    owed = (payments.where((F.col("status") == "pending") & F.col("student_id").isNotNull())
            .groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("pending_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("pending_total"),
                 F.min("created_at").alias("oldest_pending")))
    emails = students.select(F.col("id").alias("student_id"), "email")
    return (owed.join(emails, "student_id", "left")
            .select("student_id", "email", "pending_count", "pending_total", "oldest_pending"))


STUDENT_METRICS = ("total_students", "active_students", "new_registrations", "retention_rate")
DOCUMENT_METRICS = ("verification_rate", "pending_documents", "avg_processing_days")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
ALL_METRICS = STUDENT_METRICS + DOCUMENT_METRICS + ("total_programmes", "payment_status")


def _long(one_row: DataFrame, names: tuple[str, ...]) -> DataFrame:
    wide = one_row.select([F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot([], list(names), "metric", "value")


def metric_bundle(students: DataFrame, documents: DataFrame, programmes: DataFrame,
                  payments: DataFrame, as_of=DEFAULT_AS_OF,
                  names: list[str] | None = None) -> DataFrame:
    """Named dashboard metrics as long ``(metric, value)`` rows.

    One scan per table: the student metrics come from a single pass of
    conditional counts, the document metrics from the turnaround per status,
    and one ``payment_status:<status>`` row per stored payment status.
    """
    wanted = list(ALL_METRICS) if names is None else list(names)
    per_status = [f"payment_status:{status}" for status in (*PAYMENT_STATUSES, "null")]
    unknown = [n for n in wanted if n not in ALL_METRICS and n not in per_status]
    if unknown:
        raise ValueError(f"unknown metric names: {unknown}")
    cutoff = ts_lit(_cutoff(as_of, 30))
    s = students.agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count_if(F.col("status") == "active").alias("active_students"),
        F.count_if(F.col("created_at") >= cutoff).alias("new_registrations"),
        F.count_if(F.col("created_at") < cutoff).alias("cohort"),
        F.count_if((F.col("created_at") < cutoff) & (F.col("status") == "active")).alias("kept"))
    s = s.select("*", _ratio(F.col("kept"), F.col("cohort")).alias("retention_rate"))
    summary = document_summary(document_turnaround_by_status(documents, as_of))
    rate = verification_rate(documents, as_of)
    parts = [
        _long(s, STUDENT_METRICS),
        _long(summary, ("pending_documents", "avg_processing_days")),
        _long(rate, ("verification_rate",)),
        _long(programmes.agg(F.count(F.lit(1)).alias("total_programmes")), ("total_programmes",)),
        payments.groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.concat(F.lit("payment_status:"), F.coalesce("status", F.lit("null"))).alias("metric"),
            "value"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    exact = [n for n in wanted if n != "payment_status"]
    keep = F.col("metric").isin(exact)
    if "payment_status" in wanted:
        keep = keep | F.col("metric").startswith("payment_status:")
    return out.where(keep)


def duplicate_transactions(payments: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one ledger row, for reconciliation.

    Per repeated non-null transaction_id: how many rows carry it, the first and
    last payment id, how many distinct statuses and students they show, and
    their exact total. Aggregated per id (partial aggregation first), so a
    heavily repeated id never gathers its rows in one place.
    """
    return (payments.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.min("id").alias("first_payment_id"), F.max("id").alias("last_payment_id"),
                 F.count_distinct("status").alias("statuses"),
                 F.count_distinct("student_id").alias("students"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
            .where(F.col("payments") > 1))
