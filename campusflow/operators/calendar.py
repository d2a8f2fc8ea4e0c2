"""Programme calendar: period views, conflicts, recurrence and change batches.

Interval joins are equi-joins on ``(programme_id, day)``: each interval is
exploded into the calendar days it covers, so a busy programme spreads over
many join keys instead of pairing all its events with each other, and every
pair is kept in exactly one day so no deduplication shuffle is needed.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.dates import day_bounds, epoch_micros, ts_lit
from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

RECURRING = ("daily", "weekly", "monthly")


def period(events: DataFrame, start_date, end_date, programme_id=None,
           event_type=None) -> DataFrame:
    """Stored events overlapping the days ``start_date`` .. ``end_date`` (no expansion)."""
    lo, hi = day_bounds(start_date, end_date)
    rows = events.where((F.col("start_time") < ts_lit(hi)) & (F.col("end_time") >= ts_lit(lo)))
    if programme_id is not None:
        rows = rows.where(F.col("programme_id") == F.lit(programme_id))
    if event_type is not None:
        rows = rows.where(F.col("event_type") == F.lit(event_type))
    return rows.select("id", "programme_id", "title", "event_type", "location", "start_time",
                       "end_time")


def _days(start: Column, end: Column) -> Column:
    """Calendar days covered by ``[start, end]``; empty when end precedes start."""
    return F.when(end >= start, F.sequence(F.to_date(start), F.to_date(end))) \
        .otherwise(F.array().cast("array<date>"))


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("programme_id").isNotNull() & F.col("start_time").isNotNull()
                        & F.col("end_time").isNotNull())


def endpoint_conflicts(events: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Pairs (event_id, conflicting_id) where the other event's start or end lies in
    the event's closed interval, same programme, different ids.

    An other event that strictly contains the event is not caught by this
    rule. ``candidates`` are the events being checked (default: all stored).
    """
    stored = _timed(events)
    cands = _timed(candidates if candidates is not None else events)
    spans = cands.select(F.col("id").alias("event_id"), "programme_id",
                         F.col("start_time").alias("s"), F.col("end_time").alias("e"),
                         F.explode(_days(F.col("start_time"), F.col("end_time"))).alias("day"))
    points = stored.select(F.col("id").alias("conflicting_id"), "programme_id",
                           F.col("start_time").alias("os"), F.col("end_time").alias("oe"),
                           F.explode(F.array(
                               F.struct(F.lit(0).alias("kind"), F.col("start_time").alias("at")),
                               F.struct(F.lit(1).alias("kind"), F.col("end_time").alias("at"))))
                           .alias("p"))
    points = points.select("conflicting_id", "programme_id", "os", "oe", "p.kind", "p.at",
                           F.to_date("p.at").alias("day"))
    joined = spans.join(points, ["programme_id", "day"])
    inside = lambda t: (t >= F.col("s")) & (t <= F.col("e"))
    # An end point counts only when the start point did not already count.
    hit = (F.col("event_id") != F.col("conflicting_id")) & inside(F.col("at")) & (
        (F.col("kind") == 0) | ~inside(F.col("os")))
    return joined.where(hit).select("event_id", "conflicting_id", "programme_id")


def overlaps(events: DataFrame) -> DataFrame:
    """Pairs of same-programme events whose closed, non-empty intervals intersect.

    Symmetric: (a, b) is present exactly when (b, a) is. Each pair is kept
    only on its first shared day.
    """
    timed = _timed(events).where(F.col("start_time") <= F.col("end_time"))
    spans = timed.select("id", "programme_id", "start_time", "end_time",
                         F.explode(_days(F.col("start_time"), F.col("end_time"))).alias("day"))
    a = spans.select(F.col("id").alias("event_id"), "programme_id", "day",
                     F.col("start_time").alias("as_"), F.col("end_time").alias("ae"))
    b = spans.select(F.col("id").alias("conflicting_id"), "programme_id", "day",
                     F.col("start_time").alias("bs"), F.col("end_time").alias("be"))
    first_shared = F.greatest(F.to_date("as_"), F.to_date("bs"))
    return (a.join(b, ["programme_id", "day"])
            .where((F.col("event_id") != F.col("conflicting_id"))
                   & (F.col("bs") <= F.col("ae")) & (F.col("be") >= F.col("as_"))
                   & (F.col("day") == first_shared))
            .select("event_id", "conflicting_id", "programme_id"))


def expand_recurrences(events: DataFrame) -> DataFrame:
    """Occurrences of daily, weekly and monthly events up to their inclusive end.

    Occurrence k is offset from the original start by k days, weeks or
    calendar months; a month without the start's day of month has no
    occurrence. Each keeps the original duration.
    """
    rec = events.where(F.col("recurrence").isin(*RECURRING) & F.col("start_time").isNotNull()
                       & F.col("end_time").isNotNull() & F.col("recurrence_end").isNotNull())
    unit = F.col("recurrence")
    start, until = F.col("start_time"), F.col("recurrence_end")
    bound = (F.when(unit == "daily", F.timestamp_diff("DAY", start, until))
             .when(unit == "weekly", F.timestamp_diff("WEEK", start, until))
             .otherwise(F.timestamp_diff("MONTH", start, until)))
    steps = rec.select("*", F.explode(F.when(until >= start, F.sequence(F.lit(0), bound.cast("int") + 1))
                                      .otherwise(F.array().cast("array<int>"))).alias("k"))
    k = F.col("k")
    at = (F.when(unit == "daily", F.timestamp_add("DAY", k, start))
          .when(unit == "weekly", F.timestamp_add("DAY", k * 7, start))
          .otherwise(F.timestamp_add("MONTH", k, start)))
    duration = F.timestamp_diff("MICROSECOND", start, F.col("end_time"))
    out = steps.select(F.col("id").alias("parent_event_id"), k.cast("int").alias("k"),
                       "programme_id", "title", at.alias("occ_start"), duration.alias("dur"),
                       F.dayofmonth(start).alias("dom"), unit.alias("unit"), until.alias("until"))
    kept = out.where((F.col("occ_start") <= F.col("until"))
                     & ((F.col("unit") != "monthly") | (F.dayofmonth("occ_start") == F.col("dom"))))
    return kept.select("parent_event_id", "k", "programme_id", "title",
                       F.col("occ_start").alias("start_time"),
                       F.timestamp_add("MICROSECOND", F.col("dur"), F.col("occ_start"))
                       .alias("end_time"))


#: Length of the stretches of time in which events are decided side by side.
BUCKET_MICROS = 86_400_000_000
FREE, OPEN, CLASHES = 0, 1, 2


def _inside(times: list, start: int, end: int) -> bool:
    at = bisect_left(times, start)
    return at < len(times) and times[at] <= end


def _bucket_verdicts(batches):
    """What each bucket says about its undecided events, in creation order.

    An event clashes when the start or end of an admitted one lies inside it,
    and stays open when one of an open event does. An event that lies in this
    bucket alone and is free is admitted at once; for one that reaches into
    others, they have a say as well, so it is open to those after it.
    """
    current, taken, waiting = None, [], []
    for pdf in batches:
        ids, verdicts = [], []
        columns = (pdf[c].tolist() for c in ("programme_id", "bucket", "id", "s", "e", "admitted"))
        for programme, bucket, event, start, end, admitted in zip(*columns):
            if (programme, bucket) != current:
                current, taken, waiting = (programme, bucket), [], []
            here = [t for t in (start, end) if t // BUCKET_MICROS == bucket]
            verdict = FREE
            if not admitted:
                verdict = CLASHES if _inside(taken, start, end) else OPEN if _inside(waiting, start, end) else FREE
                ids.append(event)
                verdicts.append(verdict)
            if verdict != CLASHES:
                known = admitted or verdict == FREE and len(here) == 2
                for t in here:
                    insort(taken if known else waiting, t)
        yield pd.DataFrame({"id": np.array(ids, np.int64), "verdict": np.array(verdicts, np.int32)})


def admit_events(events: DataFrame) -> DataFrame:
    """Admit events in creation order (created_at, then id).

    A request fails with 'invalid_time' when a time is missing or start is
    not before end, else with 'conflict' when an earlier admitted event of
    the same programme has its start or end inside this event's closed
    interval. Rejected events never block later ones; a null programme never
    conflicts.

    Days are decided side by side, each by a loop over its own events. An event
    of several days needs the word of each of them; while it is open, later
    ones that touch it are open too. Rounds go on with the days that hold open
    events until none is left. Every round decides the first open event of
    each programme at least, and mostly all but a few.
    """
    spark = events.sparkSession
    ship_package(spark)
    run = RunOutputs(spark, "event_admission")
    valid = F.coalesce(F.col("start_time") < F.col("end_time"), F.lit(False))
    accepted = F.lit(None).cast("string")
    untimed = events.where(~valid | F.col("programme_id").isNull()).select(
        "id", valid.alias("accepted"), F.when(valid, accepted).otherwise("invalid_time").alias("reason"))

    days = F.sequence(F.floor(F.col("s") / BUCKET_MICROS), F.floor(F.col("e") / BUCKET_MICROS))
    spread = events.where(valid & F.col("programme_id").isNotNull()).select(
        "id", "programme_id", "created_at", epoch_micros(F.col("start_time")).alias("s"),
        epoch_micros(F.col("end_time")).alias("e"), F.lit(False).alias("admitted")
    ).withColumn("bucket", F.explode(days))
    decided = None
    for number in itertools.count():
        said = (spread.repartition("programme_id", "bucket")
                .sortWithinPartitions("programme_id", "bucket", "created_at", "id")
                .mapInPandas(_bucket_verdicts, "id long, verdict int"))
        verdicts = write_and_reload(said.groupBy("id").agg(F.max("verdict").alias("verdict")), run.work(f"verdicts-{number}"))
        settled = verdicts.where(F.col("verdict") != OPEN)
        decided = settled if decided is None else decided.unionByName(settled)
        if verdicts.where(F.col("verdict") == OPEN).isEmpty():
            break
        known = spread.join(verdicts, "id", "left").where(F.coalesce("verdict", F.lit(FREE)) != CLASHES)
        known = known.withColumn("admitted", F.coalesce("verdict", F.lit(FREE)) == FREE).drop("verdict")
        busy = known.where(~F.col("admitted")).select("programme_id", "bucket").distinct()
        spread = write_and_reload(known.join(busy, ["programme_id", "bucket"], "left_semi"), run.work(f"open-{number}"))
    free = F.col("verdict") == FREE
    return untimed.unionByName(decided.select(
        "id", free.alias("accepted"), F.when(~free, "conflict").alias("reason")))


def delete_events(events: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests (event_id, delete_series) together against the stored table.

    A series request also removes every event whose parent is that id.
    Returns (remaining, deleted).
    """
    single = requests.select(F.col("event_id").alias("id"))
    series = requests.where("delete_series").select(F.col("event_id").alias("parent_event_id"))
    by_id = events.join(single, "id", "left_semi")
    by_parent = events.join(series, "parent_event_id", "left_semi")
    gone = by_id.unionByName(by_parent).select("id").distinct()
    remaining = events.join(gone, "id", "left_anti")
    deleted = events.join(gone, "id", "left_semi")
    return remaining, deleted


def schedule_reminders(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Reminders (event_id, offset_seconds, reminder_type) due ``offset`` before each start.

    A request for a missing event, or one without a start time, is rejected.
    """
    known = events.where(F.col("start_time").isNotNull()).select(
        F.col("id").alias("event_id"), "start_time")
    joined = requests.join(known, "event_id", "left")
    ok = F.col("start_time").isNotNull()
    return joined.select(
        "event_id", "reminder_type", ok.alias("accepted"),
        F.when(~ok, F.lit("unknown_event")).alias("reason"),
        F.when(ok, F.timestamp_add("SECOND", -F.col("offset_seconds"), F.col("start_time")))
        .alias("due_at"))


#: Columns of an event that a patch may set.
PATCHABLE = ("title", "description", "start_time", "end_time", "event_type", "location", "max_participants")


def patch_events(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches (seq, event_id, fields, and the new values) to stored events.

    A patch sets the columns that ``fields`` names, to null too; names that
    events lack are ignored. Of several patches to a column the latest counts,
    and an event's patches are accepted or rejected together. What a recurring
    parent gets, the events of its series get as well, unless they have a patch
    of their own for it; its times move theirs by as much. Events whose times
    change fail with 'invalid_time' when they would not end after their start,
    and with 'conflict' when another event of the programme, or an event
    moved by an earlier patch, is in the way. A rejected parent leaves its
    series alone. Returns every event with all its columns, ``patched`` and
    ``reason``.
    """
    wanted = patches.dropDuplicates(["seq"]).groupBy("event_id").agg(*[
        F.max(F.when(F.array_contains("fields", c), F.struct("seq", F.col(c).alias("value")))).alias(f"_{c}")
        for c in PATCHABLE])
    wanted = wanted.withColumn("_seq", F.greatest(*[F.col(f"_{c}.seq") for c in PATCHABLE])).where("_seq is not null")
    own = events.join(wanted.withColumnRenamed("event_id", "id"), "id", "left")

    shift = {c: F.when(F.col(f"_{c}").isNotNull(), F.timestamp_diff("MICROSECOND", F.col(c), F.col(f"_{c}.value")))
             for c in ("start_time", "end_time")}
    series = own.where(F.col("_seq").isNotNull() & F.col("recurrence").isin(*RECURRING)).select(
        F.col("id").alias("parent_event_id"), F.col("_seq").alias("_parent_seq"),
        *[shift.get(c, F.col(f"_{c}")).alias(f"_parent_{c}") for c in PATCHABLE])

    def proposed(c: str) -> Column:
        parent = F.col(f"_parent_{c}")
        carried = F.timestamp_add("MICROSECOND", parent, F.col(c)) if c in shift else parent["value"]
        return (F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value"))
                .when(parent.isNotNull(), carried).otherwise(F.col(c)).alias(f"_new_{c}"))

    asked = own.join(series, "parent_event_id", "left").select(
        *events.columns, F.col("_seq").isNotNull().alias("_own"), F.col("_parent_seq").isNotNull().alias("_series"),
        F.coalesce("_seq", "_parent_seq").alias("_seq"), *[proposed(c) for c in PATCHABLE])
    run = RunOutputs(events.sparkSession, "event_patches")
    asked = write_and_reload(asked, run.work("asked"))  # several checks below read it
    start, end = F.col("_new_start_time"), F.col("_new_end_time")
    moved = ~(start.eqNullSafe(F.col("start_time")) & end.eqNullSafe(F.col("end_time")))
    moves = asked.where(moved & (start < end)).select(
        "id", "programme_id", start.alias("start_time"), end.alias("end_time"), F.col("_seq").alias("created_at"))
    taken = endpoint_conflicts(events, moves).select(F.col("event_id").alias("id")).distinct()
    among = admit_events(moves.join(taken, "id", "left_anti")).where("not accepted").select("id")
    clashes = taken.unionByName(among).withColumn("_clash", F.lit(True))
    decided = asked.join(clashes, "id", "left").withColumn(
        "reason", F.when(moved & (end <= start), "invalid_time").when(F.col("_clash"), "conflict"))

    refused = decided.where("_own and reason is not null").select(
        F.col("id").alias("parent_event_id"), F.lit(True).alias("_refused"))
    decided = decided.join(refused, "parent_event_id", "left")
    alone = F.col("_series") & ~F.col("_own") & F.coalesce("_refused", F.lit(False))
    patched = (F.col("_own") | F.col("_series")) & F.col("reason").isNull() & ~alone
    values = {c: F.when(patched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in PATCHABLE}
    values["date"] = F.when(patched & moved, start).otherwise(F.col("date"))
    return decided.select(*[values.get(c, F.col(c)).alias(c) for c in events.columns],
                          patched.alias("patched"), F.when(~alone, F.col("reason")).alias("reason"))


def patch_outcomes(patches: DataFrame, patched: DataFrame) -> DataFrame:
    """Every patch once, with the ``reason`` why it was not carried out (null when it was).

    ``patched`` is what :func:`patch_events` returned for these patches.
    """
    asked = patches.dropDuplicates(["seq"])
    events = patched.select(F.col("id").alias("event_id"), F.lit(True).alias("_known"), F.col("reason").alias("_reason"))
    sets = F.coalesce(F.arrays_overlap("fields", F.lit(list(PATCHABLE))), F.lit(False))
    return asked.join(events, "event_id", "left").select(
        *patches.columns, F.when(F.col("_known").isNull(), "unknown_event").when(~sets, "nothing_to_set")
        .otherwise(F.col("_reason")).alias("reason"))


def ics_text(col: Column) -> Column:
    """RFC 5545 text escaping: backslash, semicolon, comma and newlines."""
    escaped = F.regexp_replace(col, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, "([;,])", r"\\$1")
    return F.regexp_replace(escaped, r"\r?\n", r"\\n")


def ics_fold(line: Column) -> Column:
    """Fold a content line with CRLF and a leading space, so that no part has more than 75 bytes.

    A character takes up to four bytes, so lines with any beyond ASCII fold earlier.
    """
    wide = F.octet_length(line) > F.char_length(line)
    return F.when(wide, F.regexp_replace(line, "(.{18})(?=.)", "$1\r\n ")).otherwise(
        F.regexp_replace(line, "(.{73})(?=.)", "$1\r\n "))


def ical_lines(events: DataFrame) -> DataFrame:
    """iCalendar lines: one feed per programme, with a header, one VEVENT block per event in start order, and a footer.

    Returns (programme_id, sort_key, line); a feed is its lines in sort_key order.
    """
    fmt = lambda c: F.date_format(c, "yyyyMMdd'T'HHmmss'Z'")
    block = F.concat_ws("\r\n",
                        F.lit("BEGIN:VEVENT"),
                        F.concat(F.lit("UID:event-"), F.col("id").cast("string")),
                        F.concat(F.lit("DTSTAMP:"), fmt(F.coalesce("created_at", "start_time"))),
                        ics_fold(F.concat(F.lit("SUMMARY:"), ics_text(F.col("title")))),
                        F.concat(F.lit("DTSTART:"), fmt(F.col("start_time"))),
                        F.concat(F.lit("DTEND:"), fmt(F.col("end_time"))),
                        ics_fold(F.concat(F.lit("DESCRIPTION:"),
                                          ics_text(F.coalesce("description", F.lit(""))))),
                        ics_fold(F.concat(F.lit("LOCATION:"),
                                          ics_text(F.coalesce("location", F.lit(""))))),
                        F.lit("END:VEVENT"))
    none_at = F.lit(None).cast("timestamp_ntz")
    none_id = F.lit(None).cast("bigint")
    body = events.select("programme_id",
                         F.struct(F.lit(1).alias("part"), F.col("start_time").alias("at"),
                                  F.col("id").alias("id")).alias("sort_key"),
                         block.alias("line"))
    feeds = events.select("programme_id").distinct()
    name = F.concat(F.lit("X-WR-CALNAME:Programme "),
                    F.coalesce(F.col("programme_id").cast("string"), F.lit("none")))
    header = feeds.select("programme_id",
                          F.struct(F.lit(0).alias("part"), none_at.alias("at"), none_id.alias("id"))
                          .alias("sort_key"),
                          F.concat_ws("\r\n", F.lit("BEGIN:VCALENDAR"), F.lit("VERSION:2.0"),
                                      F.lit("PRODID:-//campusflow//calendar//EN"), name)
                          .alias("line"))
    footer = feeds.select("programme_id",
                          F.struct(F.lit(2).alias("part"), none_at.alias("at"), none_id.alias("id"))
                          .alias("sort_key"), F.lit("END:VCALENDAR").alias("line"))
    return header.unionByName(body).unionByName(footer)


def json_records(rows: DataFrame) -> DataFrame:
    """One JSON object per event with ISO times; null fields are left out."""
    iso = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    record = F.struct("id", "title", "description", iso(F.col("start_time")).alias("start_time"),
                      iso(F.col("end_time")).alias("end_time"), "event_type", "location",
                      "programme_id")
    return rows.select("id", F.to_json(record, {"ignoreNullFields": "true"}).alias("record"))
