"""Calendar queries and change jobs over the stored programme calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import calendar as C
from campusflow.sources.store import RunOutputs, write_and_reload, write_parquet
from campusflow.sources.tables import Tables

PERIOD_START, PERIOD_END = "2024-03-01", "2024-03-31"


def calendar_period(spark: SparkSession, root: str, start_date=PERIOD_START, end_date=PERIOD_END,
                    programme_id=None, event_type=None) -> DataFrame:
    return C.period(Tables(spark, root).calendar_events, start_date, end_date, programme_id,
                    event_type)


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return C.endpoint_conflicts(Tables(spark, root).calendar_events)


def schedule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return C.overlaps(Tables(spark, root).calendar_events)


def recurrence_expansion(spark: SparkSession, root: str) -> DataFrame:
    return C.expand_recurrences(Tables(spark, root).calendar_events)


def event_admission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admit stored events as create requests in creation order.

    Writes rejected requests with their reason, and the admitted events
    together with their expanded occurrences; returns every outcome.
    """
    run = RunOutputs(spark, "event_admission", out_dir)
    events = Tables(spark, root).calendar_events
    outcomes = write_and_reload(C.admit_events(events), run.work("outcomes"))
    write_parquet(events.join(outcomes.where(~F.col("accepted")), "id"), run.quarantine())
    admitted = events.join(outcomes.where("accepted").select("id"), "id", "left_semi")
    write_parquet(admitted, run.snapshot("calendar_events"))
    write_parquet(C.expand_recurrences(admitted), run.snapshot("calendar_occurrences"))
    return outcomes


def event_delete(spark: SparkSession, root: str, requests: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Delete events or whole series; write the remaining calendar as a new snapshot."""
    run = RunOutputs(spark, "event_delete", out_dir)
    remaining, _ = C.delete_events(Tables(spark, root).calendar_events, requests)
    kept = write_and_reload(remaining, run.snapshot("calendar_events"))
    return kept.select("id", "parent_event_id", "programme_id", "start_time")


def event_reminders(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    return C.schedule_reminders(Tables(spark, root).calendar_events, requests)


def event_patch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the requested event patches; write the patched calendar snapshot and return it."""
    run = RunOutputs(spark, "event_patch", out_dir)
    t = Tables(spark, root)
    patched = C.patch_events(t.calendar_events, t.event_patches)
    return write_and_reload(patched, run.snapshot("calendar_events"))


def calendar_export_json(spark: SparkSession, root: str, start_date=PERIOD_START,
                         end_date=PERIOD_END, programme_id=None, event_type=None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the period's events as JSON lines; return (id, record) of what was written."""
    run = RunOutputs(spark, "calendar_export_json", out_dir)
    events = Tables(spark, root).calendar_events
    lo_hi = C.period(events, start_date, end_date, programme_id, event_type).select("id")
    rows = events.join(lo_hi, "id", "left_semi")
    records = C.json_records(rows)
    path = run.batch("calendar_json")
    records.select("record").write.mode("overwrite").text(path)
    back = spark.read.text(path).select(F.col("value").alias("record"))
    return back.select(F.get_json_object("record", "$.id").cast("bigint").alias("id"), "record")


def calendar_ical_feed(spark: SparkSession, root: str, start_date=PERIOD_START,
                       end_date=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Write one iCalendar feed per programme for the period's events; returns the lines written.

    Each ``programme=<id>`` folder holds its feed in files that follow each
    other in the order of their names. Lines are dealt out by ranges of their
    order, so several tasks share the writing of a long feed.
    """
    run = RunOutputs(spark, "calendar_ical_feed", out_dir)
    events = Tables(spark, root).calendar_events
    ids = C.period(events, start_date, end_date).select("id")
    lines = write_and_reload(C.ical_lines(events.join(ids, "id", "left_semi")), run.work("lines"))
    ordered = ["programme", "sort_key"]
    (lines.withColumn("programme", F.coalesce(F.col("programme_id").cast("string"), F.lit("none")))
     .repartitionByRange(*ordered).sortWithinPartitions(*ordered).select("programme", "line")
     .write.mode("overwrite").option("lineSep", "\r\n").partitionBy("programme").text(run.batch("calendar_ics")))
    return lines


_PERIOD = ("start_time < TIMESTAMP '2024-04-01' AND end_time >= TIMESTAMP '2024-03-01'")

CALENDAR_PERIOD_SQL = f"""
SELECT id, programme_id, title, event_type, location, start_time, end_time
FROM calendar_events WHERE {_PERIOD}
"""

CALENDAR_EXPORT_JSON_IDS_SQL = f"SELECT id FROM calendar_events WHERE {_PERIOD}"

SCHEDULE_CONFLICTS_SQL = """
SELECT a.id AS event_id, b.id AS conflicting_id, a.programme_id
FROM calendar_events a JOIN calendar_events b
  ON a.programme_id = b.programme_id AND a.id <> b.id
WHERE a.start_time IS NOT NULL AND a.end_time IS NOT NULL
  AND b.start_time IS NOT NULL AND b.end_time IS NOT NULL
  AND ((b.start_time BETWEEN a.start_time AND a.end_time)
       OR (b.end_time BETWEEN a.start_time AND a.end_time))
"""

SCHEDULE_OVERLAPS_SQL = """
SELECT a.id AS event_id, b.id AS conflicting_id, a.programme_id
FROM calendar_events a JOIN calendar_events b
  ON a.programme_id = b.programme_id AND a.id <> b.id
WHERE a.start_time <= a.end_time AND b.start_time <= b.end_time
  AND b.start_time <= a.end_time AND b.end_time >= a.start_time
"""

RECURRENCE_EXPANSION_SQL = """
WITH r AS (
  SELECT * FROM calendar_events
  WHERE recurrence IN ('daily', 'weekly', 'monthly') AND start_time IS NOT NULL
    AND end_time IS NOT NULL AND recurrence_end IS NOT NULL),
o AS (
  SELECT r.id, r.programme_id, r.title, r.recurrence, r.start_time, r.end_time, r.recurrence_end,
         k::INTEGER AS k,
         CASE r.recurrence WHEN 'daily' THEN r.start_time + k * INTERVAL 1 DAY
                           WHEN 'weekly' THEN r.start_time + k * INTERVAL 7 DAY
                           ELSE r.start_time + k * INTERVAL 1 MONTH END AS s
  FROM r, range(0, 800) t(k))
SELECT id AS parent_event_id, k, programme_id, title, s AS start_time,
       s + (end_time - start_time) AS end_time
FROM o
WHERE s <= recurrence_end
  AND (recurrence <> 'monthly' OR day(s) = day(start_time))
"""
