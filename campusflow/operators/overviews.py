"""Overviews that bring several tables together: progress, performance, reconciliation, portal use.

Rows of the child tables are shaped alike and summed per student in one
shuffle before they meet the students.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.dates import date_lit, epoch_micros, in_day_range, to_date, ts_lit
from campusflow.operators.access import requests_once, session_bucket, sessionize

MONEY = "decimal(28,2)"


def _counted(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def _stacked(frames: list[DataFrame]) -> DataFrame:
    """The rows of all frames; a column that a frame lacks is null."""
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames)


def _total(name: str, kind: str = "long") -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)


def student_progress(students: DataFrame, documents: DataFrame, payments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per student: documents by status, fees paid and due, open tickets and the last activity."""
    status = F.col("status")
    activity = _stacked([
        documents.select("student_id", F.col("uploaded_at").alias("last_activity"),
                         *[_counted(status == s).alias(f"{s}_documents") for s in ("verified", "pending", "rejected")]),
        payments.select("student_id", F.col("created_at").alias("last_activity"),
                        F.when(status == "completed", F.col("amount")).alias("paid"),
                        F.when(status == "pending", F.col("amount")).alias("due")),
        tickets.select("student_id", F.col("created_at").alias("last_activity"),
                       _counted(status.isin("open", "in_progress")).alias("open_tickets"))])
    counts = ["verified_documents", "pending_documents", "rejected_documents"]
    sums = activity.where("student_id is not null").groupBy("student_id").agg(
        *[_total(c) for c in counts], _total("paid", MONEY), _total("due", MONEY), _total("open_tickets"),
        F.max("last_activity").alias("last_activity"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY if c in ("paid", "due") else "long").alias(c)
    people = students.select(F.col("id").alias("student_id"), "name", "programme_id", "level", "status")
    return people.join(sums, "student_id", "left").select(
        *people.columns, *[zero(c) for c in (*counts, "paid", "due", "open_tickets")], "last_activity")


def programme_performance(programmes: DataFrame, students: DataFrame, documents: DataFrame, payments: DataFrame,
                          tickets: DataFrame, start_date, end_date) -> DataFrame:
    """Per programme and month of the range: new students, documents, revenue and tickets.

    Documents, payments and tickets count for the current programme of their student.
    """
    def month(at: str) -> Column:
        return F.trunc(at, "month").alias("month")

    def dated(table: DataFrame, at: str) -> DataFrame:
        return table.where(in_day_range(F.col(at), start_date, end_date))

    one, status = F.lit(1).cast("long"), F.col("status")
    activity = _stacked([
        dated(documents, "uploaded_at").select("student_id", month("uploaded_at"), one.alias("uploaded_documents"),
                                               _counted(status == "verified").alias("verified_documents")),
        dated(payments, "created_at").where(status == "completed").select(
            "student_id", month("created_at"), F.col("amount").alias("revenue")),
        dated(tickets, "created_at").select("student_id", month("created_at"), one.alias("tickets"))])
    counts = ["uploaded_documents", "verified_documents", "tickets"]
    per_student = activity.groupBy("student_id", "month").agg(*[_total(c) for c in counts], _total("revenue", MONEY))
    people = students.select(F.col("id").alias("student_id"), "programme_id")
    joined = dated(students, "created_at").select("programme_id", month("created_at"), one.alias("new_students"))
    sums = (_stacked([per_student.join(people, "student_id").drop("student_id"), joined])
            .groupBy("programme_id", "month")
            .agg(*[_total(c) for c in (*counts, "new_students")], _total("revenue", MONEY)))
    months = F.sequence(F.trunc(date_lit(start_date), "month"), date_lit(end_date), F.expr("interval 1 month"))
    grid = programmes.select(F.col("id").alias("programme_id"), F.explode(months).alias("month"),
                             F.col("name").alias("programme_name"))
    zero = lambda c, kind="long": F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return grid.join(sums, ["programme_id", "month"], "left").select(
        "programme_id", "month", "programme_name", zero("new_students"), zero("uploaded_documents"),
        zero("verified_documents"), zero("revenue", MONEY), zero("tickets"))


def payment_disagreements(payments: DataFrame) -> DataFrame:
    """Payments whose ledger status and processor response disagree.

    The processor approves with a JSON object whose ``message`` or ``status``
    reads 'approved' in any case. 'not_booked': approved, but pending or failed
    in the ledger; 'not_confirmed': completed or refunded without approval.
    """
    response = F.try_parse_json("processor_response")
    says = lambda field: F.coalesce(F.lower(F.try_variant_get(response, f"$.{field}", "string")) == "approved", F.lit(False))
    approved = says("message") | says("status")
    finding = (F.when(approved & F.col("status").isin("pending", "failed"), "not_booked")
               .when(~approved & F.col("status").isin("completed", "refunded"), "not_confirmed"))
    return payments.select(F.col("id").alias("payment_id"), "student_id", "transaction_id", "payment_method", "status",
                           "amount", finding.alias("finding")).where("finding is not null")


def portal_sessions(log: DataFrame, timeout_seconds: int = 1800) -> DataFrame:
    """Visits per address and browser, each ended by ``timeout_seconds`` without a request.

    The rows are dealt by visitor and day, where each visit is summed up per
    page, and these sums are dealt by visit. A visitor that never pauses is
    thus spread over its days.
    """
    visitor = ["ip", "browser"]
    browser = F.coalesce(F.concat(F.lit("="), "user_agent"), F.lit(""))  # empty for null, so that it can be joined
    requests = log.where("ip is not null").select(
        "id", "ts", "ip", browser.alias("browser"), "path", "username", "success", epoch_micros(F.col("ts")).alias("t"))
    once = requests_once(requests.withColumn("day", session_bucket(timeout_seconds)), *visitor, "day")
    login = F.col("path") == "/login"
    signed_in = login & F.col("success") & F.col("username").isNotNull()
    pages = sessionize(once, visitor, timeout_seconds, bucket="day").groupBy(*visitor, "day", "session", "path").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.count_if(login & ~F.col("success")).alias("failed"),
        F.max(F.when(signed_in, F.struct("ts", "id", "username"))).alias("login"))
    return pages.repartition(*visitor, "session").groupBy(*visitor, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"),
        F.count_distinct("path").alias("pages"), F.sum("failed").alias("failed_logins"),
        F.max("login").alias("login")).select(
        "ip", F.when(F.col("browser") != "", F.expr("substring(browser, 2)")).alias("user_agent"), "session_start",
        "session_end", "requests", "pages", "failed_logins", F.col("login.username").alias("username"))


def cohorts(students: DataFrame, documents: DataFrame, payments: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Per month of enrolment and month since: students with a verified document, with a payment, and signed in.

    The first two count students who got that far by the end of the month, the
    last one those who signed in during it. Months run up to the last one that
    had ended by ``as_of``.
    """
    end = to_date(as_of).replace(day=1)
    def past(rows: DataFrame, at: str) -> DataFrame:
        return rows.where(F.col(at) < ts_lit(end))

    month = lambda at: F.trunc(at, "month")
    people = past(students, "created_at").select("id", "email", month("created_at").alias("cohort_month"))
    done = _stacked([past(documents.where("status = 'verified'"), "verified_at").select("student_id", F.col("verified_at").alias("v")),
                     past(payments.where("status = 'completed'"), "created_at").select("student_id", F.col("created_at").alias("p"))])
    first = done.groupBy("student_id").agg(month(F.min("v")).alias("v"), month(F.min("p")).alias("p"))
    reached = people.join(first, F.col("id") == F.col("student_id"))
    step = lambda at, name: reached.where(F.col(at).isNotNull()).select(
        "cohort_month", F.greatest("cohort_month", at).alias("month"), F.lit(1).alias(name))
    signed_in = past(log.where((F.col("path") == "/login") & F.col("success")), "ts").select(
        F.col("username").alias("email"), month("ts").alias("month")).distinct()
    active = people.join(signed_in, "email").select("cohort_month", "month", F.lit(1).alias("active_students"))
    events = _stacked([step("v", "verified_students"), step("p", "paid_students"), active])
    counts = ["verified_students", "paid_students", "active_students"]
    sums = events.groupBy("cohort_month", "month").agg(*[_total(c) for c in counts])

    months = F.sequence("cohort_month", F.add_months(date_lit(end), -1), F.expr("interval 1 month"))
    grid = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("students")).withColumn("month", F.explode(months))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    known = lambda c: F.coalesce(c, F.lit(0))
    return grid.join(sums, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "students", *[F.sum(known(c)).over(so_far).alias(c) for c in counts[:2]],
        known("active_students").alias("active_students"))
