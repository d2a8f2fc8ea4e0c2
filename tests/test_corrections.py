"""Hand-computed cases of jobs that change or export stored rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from campusflow.operators import calendar, helpdesk, intake, metrics, outbox, sync
from campusflow.plans import directory
from campusflow.plans import outbox as outbox_plans
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.tables import Tables, read_json_table


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def table(spark, name, rows):
    """Rows given as dicts, other columns null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_second_refund_of_a_payment_without_amount(spark):
    pays = table(spark, "payments", [{"id": 1, "status": "completed"}])
    asks = spark.createDataFrame([(1, 1, None), (2, 1, None)], "seq long, payment_id long, amount decimal(18,2)")
    got = {r.seq: r.reason for r in intake.process_refunds(pays, asks).collect()}
    assert got == {1: None, 2: "not_completed"}


def test_json_lines_and_arrays_under_any_name(spark, tmp_path):
    rows = [{"id": i, "question": f" Q{i}\n", "answer": "" if i % 2 else None, "extra": 1} for i in range(5)]
    want = [(i, f" Q{i}\n", "" if i % 2 else None, None) for i in range(5)]
    for name, text in (("a.json", "\n".join(map(json.dumps, rows))), ("b.txt", "\n" + json.dumps(rows, indent=1)),
                       ("c.json", json.dumps(rows))):
        (tmp_path / name).write_text(text)
        assert sorted(map(tuple, read_json_table(spark, str(tmp_path / name), "faq").collect())) == want
    (tmp_path / "d.json").write_text("[{ not json")
    assert read_json_table(spark, str(tmp_path / "d.json"), "faq").count() == 0


def test_roster_export_keeps_the_order_of_the_search(spark, root, tmp_path):
    want = [r.id for r in directory.roster_search(spark, root).collect()]
    assert [r.id for r in directory.roster_export(spark, root, str(tmp_path / "out")).collect()] == want


def test_unknown_payment_status_is_an_error(spark, root):
    t = Tables(spark, root)
    frames = t.students, t.student_documents, t.programmes, t.payments
    assert metrics.metric_bundle(*frames, names=["payment_status:failed"]).count() == 1
    with pytest.raises(ValueError):
        metrics.metric_bundle(*frames, names=["payment_status:bogus"])


def test_values_that_look_like_placeholders(spark):
    frame = spark.range(1).select(outbox.fill_placeholders(
        F.lit("Dear {{ name }}, {{email}} {{ other }} {{{name}}}"),
        F.create_map(F.lit("name"), F.lit("{{ email }}"), F.lit("email"), F.lit(None).cast("string"))).alias("x"))
    assert frame.first().x == "Dear {{ email }},  {{ other }} {{{ email }}}"


def test_level_lists_of_any_length(spark):
    asks = spark.createDataFrame([(1, "A", None, "x," * 3 + "y", at(1)), (2, "B", None, " z ,x", at(1))],
                                 "seq long, name string, description string, levels string, requested_at timestamp_ntz")
    new, levels = intake.add_programmes(table(spark, "programmes", [{"id": 4}]), asks,
                                        table(spark, "programme_levels", [{"id": 10}]))
    assert sorted((r.id, r.programme_id, r.level_name) for r in levels.collect()) == [
        (11, 5, "x"), (12, 5, "y"), (13, 6, "z"), (14, 6, "x")]


def test_ticket_lookup_reports_missing_ids(spark):
    tickets = table(spark, "support_tickets", [{"id": 1, "subject": "a"}, {"id": 2}])
    ids = spark.createDataFrame([(1,), (1,), (9,)], "ticket_id long")
    got = sorted((r.ticket_id, r.found, r.subject) for r in helpdesk.lookup_tickets(tickets, ids).collect())
    assert got == [(1, True, "a"), (9, False, None)]


def test_appended_requests_continue_the_stored_ids(spark, duck, root, tmp_path):
    got = {}
    for row in outbox_plans.upload_intake(spark, root, str(tmp_path)).collect():
        got.setdefault(row.table_name, []).append(row.id)
    want = {"student_documents": ("document", "(SELECT max(id) FROM student_documents)",
                                  "document_type IS NOT NULL AND file_path IS NOT NULL"),
            "mobile_devices": ("device", "max(stored_id)", "device_token IS NOT NULL"),
            "audit_logs": ("audit", "max(stored_id)", "admin_id IN (SELECT id FROM administrators)")}
    for table, (kind, last, valid) in want.items():
        start, new = duck.execute(f"SELECT {last}, count(DISTINCT seq) FILTER (stored_id IS NULL AND {valid}) "
                                  f"FROM intake_requests WHERE kind = '{kind}'").fetchone()
        assert new and sorted(got[table]) == list(range(start + 1, start + new + 1))


def test_sync_gives_all_kinds_strictly_after_the_cursor(spark):
    cursors = table(spark, "sync_cursors", [{"user_id": 1, "last_sync": at(10)}, {"user_id": 2}])
    students = table(spark, "students", [{"id": 1, "programme_id": 7, "created_at": at(1)},
                                         {"id": 2, "programme_id": 8, "created_at": at(1)}])
    events = table(spark, "calendar_events", [{"id": 20 + d, "programme_id": 7, "created_at": at(d)} for d in (9, 10, 11)])
    documents = table(spark, "student_documents", [
        {"id": 30, "student_id": 1, "uploaded_at": at(2), "verified_at": at(12)},
        {"id": 31, "student_id": 1, "uploaded_at": at(10)}])
    updates = table(spark, "app_updates", [
        {"id": 40, "kind": "profile", "user_id": 1, "changed_at": at(10, 1)},
        {"id": 41, "kind": "notification", "user_id": 1, "changed_at": at(13)},
        {"id": 42, "kind": "notification", "user_id": 1, "changed_at": at(10)}])
    got = sync.changes_since(cursors, students, events, documents, updates).collect()
    assert sorted((r.user_id, r.kind, r.item_id) for r in got) == [
        (1, "calendar", 31), (1, "document", 30), (1, "notification", 41), (1, "profile", 40), (2, "profile", 2)]


def test_event_patches(spark):
    def event(i, day, hour, **more):
        return {"id": i, "title": f"t{i}", "programme_id": 7, "start_time": at(day, hour), "date": at(day, hour),
                "end_time": at(day, hour + 1), "max_participants": 5, "recurrence": "none"} | more

    events = table(spark, "calendar_events", [
        event(1, 1, 8), event(2, 2, 8), event(3, 3, 8), event(4, 4, 8, recurrence="weekly"),
        event(5, 11, 8, parent_event_id=4), event(6, 12, 8, start_time=None, end_time=None), event(7, 13, 8)])

    def move(seq, i, day, hour):
        return {"seq": seq, "event_id": i, "fields": ["start_time", "end_time"], "start_time": at(day, hour),
                "end_time": at(day, hour + 1)}

    patches = table(spark, "event_patches", [
        move(1, 1, 20, 8), move(2, 2, 20, 8), move(3, 3, 13, 8), move(4, 4, 4, 10), move(5, 6, 21, 8), move(5, 6, 21, 8),
        {"seq": 6, "event_id": 7, "fields": ["title", "nonsense"], "location": "stray"},
        {"seq": 7, "event_id": 4, "fields": ["location"], "location": "Hall"},
        {"seq": 8, "event_id": 99, "fields": ["title"]}, {"seq": 9, "event_id": 1, "fields": []}])
    out = calendar.patch_events(events, patches)
    assert out.columns == [*events.columns, "patched", "reason"]
    got = {r.id: r for r in out.collect()}
    assert len(got) == 7 and all(r.max_participants == 5 for r in got.values())
    assert (got[1].start_time, got[1].date, got[1].reason) == (at(20, 8), at(20, 8), None)
    assert (got[2].start_time, got[2].reason, got[3].reason) == (at(2, 8), "conflict", "conflict")
    assert (got[4].start_time, got[4].location) == (at(4, 10), "Hall")
    assert (got[5].start_time, got[5].end_time, got[5].location, got[5].patched) == (at(11, 10), at(11, 11), "Hall", True)
    assert (got[6].start_time, got[6].reason) == (at(21, 8), None)
    assert (got[7].title, got[7].location, got[7].patched) == (None, None, True)
