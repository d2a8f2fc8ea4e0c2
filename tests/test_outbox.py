"""Outbox, device and help-article operators on hand-written rows. All names and messages are made up."""

import datetime as dt

from campusflow.operators import helpdesk as H
from campusflow.operators import outbox as O


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_device_tokens_of_some_users(spark):
    devices = spark.createDataFrame([(1, "t1", "ios"), (1, "t2", None), (2, "t3", "web"), (None, "t4", "web")],
                                    "user_id long, device_token string, platform string")
    users = spark.createDataFrame([(1,), (1,), (3,), (None,)], "user_id long")
    assert rows(O.device_tokens(devices, users)) == [(1, "t1", "ios"), (1, "t2", None)]


def test_delivery_tally(spark):
    log = spark.createDataFrame([(1, True), (1, False), (1, None), (2, False)], "campaign_id long, delivered boolean")
    assert rows(O.delivery_tally(log)) == [(1, 3, 1, 1), (2, 1, 0, 1)]


def test_campaign_needs_all_four_fields(spark):
    campaigns = spark.createDataFrame(
        [(1, "News", "Welcome", ["a@x.org", "b@x.org"], {"k": "v"}), (2, None, "Welcome", ["c@x.org"], None), (3, "Hi", "T", [], {})],
        "campaign_id long, subject string, template_name string, recipients array<string>, template_data map<string,string>")
    assert rows(O.campaign_recipients(campaigns)) == [
        (1, "News", "Welcome", True, [], "a@x.org"), (1, "News", "Welcome", True, [], "b@x.org"),
        (2, None, "Welcome", False, ["subject", "template_data"], None), (3, "Hi", "T", True, [], None)]


def test_mail_merge(spark):
    templates = spark.createDataFrame([("t", "Dear {{ name }}", "{{name}} owes {{ sum }}; {{ other }}")],
                                      "template_name string, subject string, body string")
    data = spark.createDataFrame([(1, "t", {"name": "Ana {{ sum }}", "sum": None}), (2, "unknown", {"name": "Bo"})],
                                 "id long, template_name string, data map<string,string>")
    got = rows(O.mail_merge(data, templates).drop("data"))
    assert got == [(1, "t", "Dear Ana {{ sum }}", "Ana {{ sum }} owes ; {{ other }}"), (2, "unknown", "", "")]


def test_bulk_mail(spark):
    students = spark.createDataFrame([(1, "Ana"), (2, None)], "id long, name string")
    audience = spark.createDataFrame([(1, "ana@x.org"), (2, "bo@x.org")], "student_id long, email string")
    got = {r.student_id: r for r in O.bulk_mail(audience, students, "Announcement").collect()}
    assert (got[1].recipient, got[1].status, got[1].subject) == ("ana@x.org", "pending", "Programme news")
    assert got[1].body.startswith("Dear Ana, ") and got[2].body.startswith("Dear , ")
    assert {(r.subject, r.body) for r in O.bulk_mail(audience, students, "announcement").collect()} == {("", "")}


def test_push_payloads(spark):
    notes = spark.createDataFrame([(1, 7, "T", "B", {"a": "1"}, "urgent"), (2, 8, "T", "B", None, "info"), (3, 7, "T", "B", {}, None)],
                                  "notification_id long, user_id long, title string, body string, data map<string,string>, notification_type string")
    devices = spark.createDataFrame([(7, "t2"), (7, "t1"), (7, "t1")], "user_id long, device_token string")
    assert rows(O.push_payloads(notes, devices)) == [
        (1, 7, "T", "B", '{"a":"1"}', ["t1", "t2"], "high", None), (2, 8, "T", "B", None, [], "normal", "no_devices"),
        (3, 7, "T", "B", "{}", ["t1", "t2"], "normal", None)]
