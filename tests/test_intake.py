import datetime as dt
from decimal import Decimal

import pytest

from campusflow.operators import intake as I
from campusflow.plans import intake as Q
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (Q.email_validity, Q.EMAIL_VALIDITY_SQL),
    (Q.phone_validity, Q.PHONE_VALIDITY_SQL),
    (Q.registration_intake, Q.REGISTRATION_INTAKE_SQL),
    (Q.student_direct_insert, Q.STUDENT_DIRECT_INSERT_SQL),
    (Q.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (Q.document_review, Q.DOCUMENT_REVIEW_SQL),
    (Q.ticket_intake, Q.TICKET_INTAKE_SQL),
    (Q.payment_intake, Q.PAYMENT_INTAKE_SQL),
])
def test_intake_matches_sql(spark, duck, root, query, sql):
    assert_same_rows(query(spark, root), duck, sql)


def test_format_rules(spark):
    from pyspark.sql import functions as F
    from campusflow.functions.formats import valid_email, valid_phone
    emails = {"é@b.co": True, "a+b@c.co": False, "a@b": False, " a@b.co": False,
              "a@b.co\n": True, "a@b.co\n\n": False, None: None}
    df = spark.createDataFrame([(k,) for k in emails], "v string")
    got = {r.v: r.ok for r in df.select("v", valid_email(F.col("v")).alias("ok")).collect()}
    assert got == emails
    phones = {"12345678": False, "123456789": True, "1" + "2" * 15: True, "2" * 16: False,
              "+447700900123": True, "0770 090 0123": False, "١٢٣٤٥٦٧٨٩": True}
    df = spark.createDataFrame([(k,) for k in phones], "v string")
    got = {r.v: r.ok for r in df.select("v", valid_phone(F.col("v")).alias("ok")).collect()}
    assert got == phones


def _students(spark):
    return spark.createDataFrame(
        [(10, "Old", "old@x.org", "123456789", 1, "100", "active", dt.datetime(2023, 1, 1))],
        "id bigint, name string, email string, phone string, programme_id bigint, level string, "
        "status string, created_at timestamp_ntz")


def test_same_email_three_times(spark):
    subs = spark.createDataFrame(
        [(1, "A", "a@x.org", "12", "Prog", "100", dt.datetime(2024, 1, 1)),
         (2, "A", "a@x.org", "123456789", "Prog", "100", dt.datetime(2024, 1, 2)),
         (2, "A", "a@x.org", "123456789", "Prog", "100", dt.datetime(2024, 1, 2)),
         (3, "A", "a@x.org", "123456789", "Nope", "100", dt.datetime(2024, 1, 3)),
         (4, "B", "old@x.org", "123456789", "Prog", "100", dt.datetime(2024, 1, 4)),
         (5, "C", "c@x.org", "123456789", "Nope", "100", dt.datetime(2024, 1, 5)),
         (6, "D", "d@x.org", "123456789", "Prog", "", dt.datetime(2024, 1, 6)),
         (7, "E", "e@x.org", "123456789", "Prog", " ", dt.datetime(2024, 1, 7))],
        "seq bigint, name string, email string, phone string, programme string, level string, "
        "submitted_at timestamp_ntz")
    progs = spark.createDataFrame([(5, "Prog"), (3, "Prog")], "id bigint, name string")
    out = {r.seq: r for r in I.registration_intake(subs, _students(spark), progs).collect()}
    assert len(out) == 7
    assert out[1].reason == "invalid_phone"
    assert (out[2].outcome, out[2].programme_id, out[2].student_id) == ("accepted", 3, 11)
    assert out[3].reason == "email_taken"
    assert out[4].reason == "email_taken"
    assert out[5].reason == "unknown_programme"
    assert out[6].reason == "missing_field"
    assert (out[7].outcome, out[7].student_id) == ("accepted", 12)


def test_refunds_in_sequence(spark):
    pays = spark.createDataFrame(
        [(1, Decimal("100.00"), "completed", "card"), (2, Decimal("50.00"), "pending", "bank_transfer")],
        "id bigint, amount decimal(18,2), status string, payment_method string")
    reqs = spark.createDataFrame(
        [(1, 1, Decimal("150.00")), (2, 1, Decimal("0.00")), (3, 1, Decimal("10.00")),
         (4, 1, Decimal("-1.00")), (5, 2, Decimal("1.00")), (6, 9, Decimal("1.00"))],
        "seq bigint, payment_id bigint, amount decimal(18,2)")
    out = {r.seq: r for r in I.process_refunds(pays, reqs).collect()}
    assert out[1].reason == "too_large"
    assert (out[2].accepted, out[2].refund_amount, out[2].route) == (True, Decimal("100.00"), "card")
    assert out[3].reason == "not_completed"
    assert out[4].reason == "negative_amount"
    assert out[5].reason == "not_completed" and out[6].reason == "not_completed"
    ledger = {r.id: r.status for r in I.refunded_ledger(pays, I.process_refunds(pays, reqs)).collect()}
    assert ledger == {1: "refunded", 2: "pending"}


def test_ticket_updates_keep_stored_values(spark):
    tickets = spark.createDataFrame(
        [(1, "open", None, None), (2, "open", "old", 5), (3, "open", None, None)],
        "id bigint, status string, resolution string, admin_id bigint")
    updates = spark.createDataFrame(
        [(1, 10, "closed", None, 4), (1, 11, "resolved", "Done", None), (1, 12, "open", "", 0),
         (2, 20, "closed", None, None), (99, 1, "closed", "x", 1)],
        "ticket_id bigint, seq bigint, status string, resolution string, admin_id bigint")
    out = {r.id: r for r in I.apply_ticket_updates(tickets, updates).collect()}
    assert tuple(out[1])[1:] == ("open", "Done", 4, True)
    assert tuple(out[2])[1:] == ("closed", "old", 5, True)
    assert tuple(out[3])[1:] == ("open", None, None, False)


def test_rank_in_sequence_spans_buckets(spark):
    from campusflow.operators.sequencing import rank_in_sequence
    seqs = [5, 3, 70000, 65536, 1 << 20, 2]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.rank for r in rank_in_sequence(df).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_programme_intake_levels(spark):
    progs = spark.createDataFrame([(4, "X", None, None)],
                                  "id bigint, name string, description string, created_at timestamp_ntz")
    levels = spark.createDataFrame([(9, 4, "100", None)],
                                   "id bigint, programme_id bigint, level_name string, created_at timestamp_ntz")
    reqs = spark.createDataFrame([(1, "New", None, " 100, 200,,100 ", None)],
                                 "seq bigint, name string, description string, levels string, "
                                 "requested_at timestamp_ntz")
    new, lv = I.add_programmes(progs, reqs, levels)
    assert [tuple(r)[:2] for r in new.collect()] == [(5, "New")]
    assert sorted((r.id, r.programme_id, r.level_name) for r in lv.collect()) == [
        (10, 5, "100"), (11, 5, "200")]


def test_welcome_rows_name_the_submission(spark, root):
    rows = Q.welcome_messages(spark, root).collect()
    accepted = Q.registration_intake(spark, root).where("outcome = 'accepted'").count()
    assert len(rows) == accepted > 0
    for r in rows:
        assert r.name in r.body and r.programme in r.body and r.level in r.body
        assert (r.template, r.status) == ("welcome", "pending")


def test_review_notices_carry_feedback(spark, root):
    rows = Q.review_notices(spark, root).collect()
    assert rows
    for r in rows:
        assert r.document_type in r.body
        if r.feedback:
            assert r.feedback in r.body
        assert r.template == "document_" + r.template.split("_", 1)[1]
