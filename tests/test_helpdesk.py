import math

import pytest

from campusflow.operators import helpdesk as H
from campusflow.plans import helpdesk as Q
from campusflow.sources.tables import Tables, broken_json_records, read_json_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (Q.query_tokens, Q.QUERY_TOKENS_SQL),
    (Q.faq_tfidf, Q.FAQ_TFIDF_SQL),
    (Q.faq_match, Q.FAQ_MATCH_SQL),
    (Q.ticket_auto_resolution, Q.TICKET_AUTO_RESOLUTION_SQL),
])
def test_helpdesk_matches_sql(spark, duck, root, query, sql):
    assert_same_rows(query(spark, root), duck, sql)


def _faq(spark):
    return spark.createDataFrame(
        [(1, "How do I reset my password?", "Use the reset link.", "technical"),
         (2, "When are exam results published?", "In June.", "academic"),
         (3, "How do I reset my password?", "Call the desk.", "technical")],
        "id bigint, question string, answer string, category string")


def test_tfidf_weights_are_unit_length(spark):
    rows = H.faq_tfidf(_faq(spark)).collect()
    by_faq = {}
    for r in rows:
        by_faq.setdefault(r.faq_id, 0.0)
        by_faq[r.faq_id] += r.weight ** 2
    assert all(math.isclose(v, 1.0) for v in by_faq.values())
    idf = {r.term: r.idf for r in rows}
    assert math.isclose(idf["reset"], math.log(4 / 3) + 1)
    assert math.isclose(idf["exam"], math.log(4 / 2) + 1)


def test_match_tie_and_no_overlap(spark):
    faq = _faq(spark)
    tickets = spark.createDataFrame(
        [(1, "reset password", "open"), (2, "Zebra!", "open"), (3, None, "open"),
         (4, "EXAM results", "closed")], "id bigint, description string, status string")
    got = {r.id: r for r in H.match_tickets(tickets, faq, H.faq_tfidf(faq)).collect()}
    # The FAQ side keeps its stop words, so even a close query stays under 0.7.
    assert got[1].faq_id == 1 and got[1].needs_human
    assert got[1].confidence == pytest.approx(0.632455532)
    assert (got[2].faq_id, got[2].confidence, got[2].needs_human) == (1, 0.0, True)
    assert got[2].answer == H.FALLBACK_ANSWER and got[3].confidence == 0.0
    assert got[4].faq_id == 2
    tokens = {r.id: r.tokens for r in H.query_tokens(tickets).collect()}
    assert tokens[4] == ["exam", "results"] and tokens[3] == []


def test_faq_json_export_round_trip(spark, root, tmp_path):
    faq = Tables(spark, root).faq
    faq.write.json(str(tmp_path / "faq_lines"))
    back = read_json_table(spark, str(tmp_path / "faq_lines"), "faq")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, faq.collect()))
    missing = read_json_table(spark, str(tmp_path / "nope.json"), "faq")
    assert missing.count() == 0 and missing.schema == faq.schema
    import json
    (tmp_path / "faq.json").write_text(json.dumps(
        [{"id": 1, "question": "Where is the library?", "answer": "Hall 2", "category": "academic"}]))
    one = read_json_table(spark, str(tmp_path / "faq.json"), "faq").collect()
    assert [r.answer for r in one] == ["Hall 2"]


@pytest.mark.parametrize("array", [False, True])
def test_json_record_with_a_wrong_type_is_kept_and_reported(spark, tmp_path, array):
    # Made-up export: the second record has a text where the id belongs.
    records = ['{"id": 1, "question": "Where?", "answer": "Hall 2"}', '{"id": "two", "question": "When?", "answer": "Noon"}',
               '{"id": 3, "question": "Who?", "answer": "Anyone"}']
    path = tmp_path / "faq.json"
    path.write_text("[" + ",\n".join(records) + "]" if array else "\n".join([*records, "no record"]))
    rows = read_json_table(spark, str(path), "faq").collect()
    assert [(r.id, r.question, r.answer) for r in rows] == [(1, "Where?", "Hall 2"), (None, "When?", "Noon"), (3, "Who?", "Anyone")]
    broken = broken_json_records(spark, str(path), "faq").collect()
    assert any('"two"' in r.record for r in broken)
    assert array or [r.record for r in broken] == [records[1], "no record"]
