"""Report jobs: chosen reports over a range, written as detail and summary datasets.

Everything is validated before anything is written. Each report's detail and
summary are written beside each other; if any write fails, the folders this
run created are removed again, so a failed run leaves no partial output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import DEFAULT_AS_OF, day_bounds, to_date
from campusflow.operators import reports as R
from campusflow.session import output_root
from campusflow.sources.store import RunOutputs, write_csv, write_json_lines
from campusflow.sources.tables import Tables

REPORT_TYPES = ("enrollment", "financial", "verification")
FORMATS = ("csv", "json")


def _report_frames(t: Tables, kind: str, start_date, end_date,
                   filters: dict) -> tuple[DataFrame, DataFrame]:
    if kind == "enrollment":
        detail = R.enrolment_report(t.students, t.programmes, start_date, end_date,
                                    filters.get("programme_id"), filters.get("status"))
        return detail, R.enrolment_summary(detail)
    if kind == "financial":
        detail = R.financial_report(t.payments, start_date, end_date,
                                    filters.get("payment_method"), filters.get("status"))
        return detail, R.financial_summary(detail)
    detail = R.verification_report(t.student_documents, start_date, end_date,
                                   filters.get("document_type"), filters.get("status"))
    return detail, R.verification_summary(detail)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _remove_created(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run created (and only those)."""
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        if fs.exists(p):
            fs.delete(p, True)


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        write_json_lines(df, path)


def run_reports(spark: SparkSession, root: str, report_types, start_date, end_date,
                filters: dict | None, fmt: str, base: str) -> DataFrame:
    """Validate, then write each report's detail and summary under ``base/<type>/``.

    Returns one row per report: report_type, detail_rows written and the
    summary row as JSON (null fields omitted).
    """
    kinds = [report_types] if isinstance(report_types, str) else list(report_types)
    unknown = [k for k in kinds if k not in REPORT_TYPES]
    if unknown or not kinds:
        raise ValueError(f"unknown report types: {unknown or kinds}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    day_bounds(start_date, end_date)
    t = Tables(spark, root)
    created: list[str] = []
    rows: list[DataFrame] = []
    try:
        for kind in kinds:
            detail, summary = _report_frames(t, kind, start_date, end_date, filters or {})
            folder = f"{base}/{kind}"
            if not _exists(spark, folder):
                created.append(folder)
            _write(detail, f"{folder}/detail", fmt)
            _write(summary, f"{folder}/summary", fmt)
            reread = (spark.read.schema(detail.schema).option("header", True).option("escape", '"')
                      .option("multiLine", True).csv(f"{folder}/detail")
                      if fmt == "csv" else spark.read.schema(detail.schema).json(f"{folder}/detail"))
            count = reread.agg(F.count(F.lit(1)).alias("detail_rows")).select(
                F.lit(kind).alias("report_type"), "detail_rows",
                F.lit(None).cast("string").alias("summary_json"))
            js = summary.select(F.lit(kind).alias("report_type"),
                                F.lit(None).cast("bigint").alias("detail_rows"),
                                F.to_json(F.struct(*summary.columns),
                                          {"ignoreNullFields": "true"}).alias("summary_json"))
            rows.append(count.unionByName(js).groupBy("report_type").agg(
                F.max("detail_rows").alias("detail_rows"),
                F.max("summary_json").alias("summary_json")))
            # Materialise now so a failure surfaces inside the cleanup guard.
            rows[-1] = spark.createDataFrame(rows[-1].collect(), rows[-1].schema)
    except Exception:
        _remove_created(spark, created)
        raise
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out


def report_export(spark: SparkSession, root: str, report_types=REPORT_TYPES,
                  start_date=R.DEFAULT_START, end_date=R.DEFAULT_END, filters: dict | None = None,
                  fmt: str = "csv", out_dir: str | None = None) -> DataFrame:
    """Run the chosen reports over a range with filters; write detail and summary datasets."""
    run = RunOutputs(spark, "report_export", out_dir)
    return run_reports(spark, root, report_types, start_date, end_date, filters, fmt,
                       run.batch("reports"))


def daily_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, fmt: str = "csv",
                 out_dir: str | None = None) -> DataFrame:
    """All three reports for the calendar day before ``as_of``.

    Output goes to a folder named by the day, so a rerun for the same day
    replaces that day's output and leaves other days alone.
    """
    day = to_date(as_of) - dt.timedelta(days=1)
    base = f"{(out_dir or output_root(spark)).rstrip('/')}/daily_reports/day={day.isoformat()}"
    result = run_reports(spark, root, REPORT_TYPES, day, day, None, fmt, base)
    return result.select("report_type", F.lit(day.isoformat()).cast("date").alias("day"),
                         F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"))


CUSTOM_TABLES = ("students", "programmes", "payments", "student_documents", "calendar_events",
                 "support_tickets")

DEFAULT_CUSTOM_QUERY = """
SELECT p.name AS programme_name, count(*) AS payments, sum(pay.amount) AS total_amount
FROM payments pay
JOIN students s ON s.id = pay.student_id
LEFT JOIN programmes p ON p.id = s.programme_id
WHERE pay.status = :status AND pay.created_at >= :since
GROUP BY p.name
"""


def custom_sql_report(spark: SparkSession, root: str, query: str = DEFAULT_CUSTOM_QUERY,
                      args: dict | None = None) -> DataFrame:
    """Run a user-supplied Spark SQL query with bound named parameters over the stored tables.

    Parameters are bound, never pasted into the text, so values cannot
    change the query's shape.
    """
    t = Tables(spark, root)
    for name in CUSTOM_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    bound = args if args is not None else {
        "status": "completed", "since": dt.datetime(2023, 9, 1)}
    return spark.sql(query, args=bound)
