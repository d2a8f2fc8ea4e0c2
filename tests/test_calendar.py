import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.operators import calendar as C
from campusflow.plans import calendar as Q
from campusflow.sources.tables import Tables
from tests.conftest import assert_same_rows

SCHEMA = ("id bigint, title string, description string, date timestamp_ntz, programme_id bigint, "
          "start_time timestamp_ntz, end_time timestamp_ntz, event_type string, location string, "
          "recurrence string, recurrence_end timestamp_ntz, max_participants int, "
          "parent_event_id bigint, created_at timestamp_ntz")


def _event(i, start, end, programme=1, recurrence="none", until=None, created=None, parent=None):
    return (i, f"e{i}", None, start, programme, start, end, "lecture", None, recurrence, until,
            None, parent, created or dt.datetime(2024, 1, 1, 0, 0, i))


@pytest.mark.parametrize("query, sql", [
    (Q.calendar_period, Q.CALENDAR_PERIOD_SQL),
    (Q.schedule_conflicts, Q.SCHEDULE_CONFLICTS_SQL),
    (Q.schedule_overlaps, Q.SCHEDULE_OVERLAPS_SQL),
    (Q.recurrence_expansion, Q.RECURRENCE_EXPANSION_SQL),
])
def test_calendar_matches_sql(spark, duck, root, query, sql):
    assert_same_rows(query(spark, root), duck, sql)


def test_json_export_ids(spark, duck, root):
    got = Q.calendar_export_json(spark, root)
    assert_same_rows(got.select("id"), duck, Q.CALENDAR_EXPORT_JSON_IDS_SQL)
    rec = got.first().record
    assert '"start_time":"' in rec and "null" not in rec


def test_endpoint_rule_misses_containment(spark):
    h = lambda x: dt.datetime(2024, 1, 1) + dt.timedelta(hours=x)
    events = spark.createDataFrame([
        _event(1, h(9), h(12)), _event(2, h(10), h(11)),   # 2 inside 1
        _event(3, h(24 + 9), h(24 + 10)), _event(4, h(24 + 10), h(24 + 11)),  # touching
        _event(5, h(48), h(96)), _event(6, h(70), h(72), programme=None)], SCHEMA)
    pairs = {(r.event_id, r.conflicting_id) for r in C.endpoint_conflicts(events).collect()}
    assert pairs == {(1, 2), (3, 4), (4, 3)}
    both = {(r.event_id, r.conflicting_id) for r in C.overlaps(events).collect()}
    assert both == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_monthly_skips_short_months(spark):
    events = spark.createDataFrame([_event(1, dt.datetime(2024, 1, 31, 9), dt.datetime(2024, 1, 31, 10),
                                           recurrence="monthly", until=dt.datetime(2024, 5, 31, 9))],
                                   SCHEMA)
    starts = sorted(r.start_time for r in C.expand_recurrences(events).collect())
    assert starts == [dt.datetime(2024, 1, 31, 9), dt.datetime(2024, 3, 31, 9),
                      dt.datetime(2024, 5, 31, 9)]


def test_admission_candidates(spark):
    h = lambda x: dt.datetime(2024, 1, 1) + dt.timedelta(hours=x)
    events = spark.createDataFrame([
        _event(1, h(9), h(10)), _event(2, h(9.5), h(11)), _event(3, h(10.5), h(12)),
        _event(4, h(13), h(13)), _event(5, h(1), h(2), created=dt.datetime(2023, 1, 1))], SCHEMA)
    got = {r.id: (r.accepted, r.reason) for r in C.admit_events(events).collect()}
    assert got == {1: (True, None), 2: (False, "conflict"), 3: (True, None),
                   4: (False, "invalid_time"), 5: (True, None)}


def _brute_admission(rows):
    admitted = {}
    out = {}
    for r in sorted(rows, key=lambda r: (r.created_at is not None, r.created_at, r.id)):
        if r.start_time is None or r.end_time is None or r.start_time >= r.end_time:
            out[r.id] = (False, "invalid_time")
            continue
        clash = r.programme_id is not None and any(
            r.start_time <= s <= r.end_time or r.start_time <= e <= r.end_time
            for s, e in admitted.get(r.programme_id, []))
        if clash:
            out[r.id] = (False, "conflict")
        else:
            out[r.id] = (True, None)
            admitted.setdefault(r.programme_id, []).append((r.start_time, r.end_time))
    return out


def test_admission_matches_sequential_loop(spark, root):
    events = Tables(spark, root).calendar_events
    got = {r.id: (r.accepted, r.reason) for r in C.admit_events(events).collect()}
    assert got == _brute_admission(events.collect())


def test_delete_and_reminders(spark):
    h = lambda x: dt.datetime(2024, 1, 1) + dt.timedelta(hours=x)
    events = spark.createDataFrame([
        _event(1, h(1), h(2), recurrence="daily", until=h(100)), _event(2, h(25), h(26), parent=1),
        _event(3, h(3), h(4)), _event(4, None, None)], SCHEMA)
    reqs = spark.createDataFrame([(1, True), (3, False)], "event_id bigint, delete_series boolean")
    remaining, deleted = C.delete_events(events, reqs)
    assert sorted(r.id for r in remaining.collect()) == [4]
    assert remaining.count() + deleted.count() == events.count()
    rem = spark.createDataFrame([(1, 1800, "email"), (4, 60, "push"), (0, 60, "email")],
                                "event_id bigint, offset_seconds bigint, reminder_type string")
    got = {(r.event_id, r.reminder_type): r for r in C.schedule_reminders(events, rem).collect()}
    assert got[(1, "email")].due_at == h(0.5)
    assert got[(4, "push")].reason == "unknown_event" and got[(0, "email")].accepted is False


def test_ical_feed_lines(spark, root, tmp_path):
    lines = Q.calendar_ical_feed(spark, root, out_dir=str(tmp_path))
    import glob
    feeds = glob.glob(str(tmp_path / "calendar_ics" / "*" / "programme=*"))
    assert len(feeds) == Q.calendar_period(spark, root).select("programme_id").distinct().count()
    for feed in feeds:
        parts = sorted(p for p in glob.glob(feed + "/part-*") if not p.endswith(".crc"))
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        assert text.startswith("BEGIN:VCALENDAR") and text.rstrip().endswith("END:VCALENDAR")
        starts = [line for line in text.splitlines() if line.startswith("DTSTART:")]
        assert starts == sorted(starts)
    text = [r.line for r in lines.collect()]
    assert any(t.startswith("BEGIN:VCALENDAR") for t in text)
    assert sum(t.startswith("BEGIN:VEVENT") for t in text) == Q.calendar_period(spark, root).count()


def test_admission_across_midnight(spark):
    h = lambda x: dt.datetime(2024, 1, 1) + dt.timedelta(hours=x)
    events = spark.createDataFrame([
        _event(1, h(22), h(27)),                     # runs past midnight
        _event(2, h(25), h(26)),                     # next day, inside event 1
        _event(3, h(26.5), h(30)),                   # meets event 1's end
        _event(4, h(31), h(32))], SCHEMA)
    got = {r.id: (r.accepted, r.reason) for r in C.admit_events(events).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "conflict"), 4: (True, None)}


def test_admission_through_chains_of_long_events(spark):
    """Made-up events of up to nine days, crowded enough to need several rounds."""
    import random
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        begin = start + dt.timedelta(hours=rng.randrange(24 * 60))
        rows.append(_event(i, begin, begin + dt.timedelta(hours=rng.choice([1, 2, 30, 70, 200])), programme=rng.randrange(3),
                           created=start + dt.timedelta(minutes=rng.randrange(200))))
    events = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.accepted, r.reason) for r in C.admit_events(events).collect()}
    assert got == _brute_admission(events.collect())
    assert C.admit_events(events.limit(0)).collect() == []
