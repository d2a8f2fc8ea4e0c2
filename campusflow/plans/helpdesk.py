"""Help-desk queries: tokens, FAQ TF-IDF, ticket matching and auto-resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import DEFAULT_AS_OF, ts_lit
from campusflow.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from campusflow.operators import helpdesk as H
from campusflow.operators.assignment import assign_waiting
from campusflow.operators.questions import unanswered_groups
from campusflow.sources.store import RunOutputs, write_and_reload, write_parquet
from campusflow.sources.tables import Tables


def query_tokens(spark: SparkSession, root: str) -> DataFrame:
    return H.query_tokens(Tables(spark, root).support_tickets)


def ticket_lookup(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """The tickets asked for by ``ticket_id``, with ``found`` false where there is none."""
    return H.lookup_tickets(Tables(spark, root).support_tickets, ids)


def faq_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return H.faq_tfidf(Tables(spark, root).faq)


def faq_match(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    t = Tables(spark, root)
    faq = t.faq
    return H.match_tickets(t.support_tickets, faq, H.faq_tfidf(faq), threshold)


def ticket_auto_resolution(spark: SparkSession, root: str, threshold: float = 0.9,
                           as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Resolve open tickets with a confident FAQ answer; write the new tickets snapshot."""
    run = RunOutputs(spark, "ticket_auto_resolution", out_dir)
    t = Tables(spark, root)
    faq, tickets = t.faq, t.support_tickets
    matches = H.match_tickets(tickets, faq, H.faq_tfidf(faq))
    resolved = write_and_reload(H.auto_resolutions(tickets, matches, faq, threshold),
                                run.work("resolved"))
    r = resolved.select("id", F.lit(True).alias("_hit"), F.col("status").alias("_status"),
                        F.col("resolution").alias("_resolution"))
    hit = F.col("_hit").isNotNull()
    snapshot = tickets.join(r, "id", "left").select(*[
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(hit, F.col("_resolution")).otherwise(F.col("resolution")).alias("resolution")
        if c == "resolution"
        else F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at" else F.col(c) for c in tickets.columns])
    write_parquet(snapshot, run.snapshot("support_tickets"))
    return resolved


def ticket_assignment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give every waiting ticket to an administrator; write the new tickets snapshot."""
    run = RunOutputs(spark, "ticket_assignment", out_dir)
    t = Tables(spark, root)
    given = write_and_reload(assign_waiting(t.support_tickets, t.administrators), run.work("given"))
    new = given.select(F.col("ticket_id").alias("id"), F.col("assigned_to").alias("_given"))
    tickets = t.support_tickets
    snapshot = tickets.join(new, "id", "left").select(*[
        F.coalesce("_given", c).alias(c) if c == "assigned_to" else c for c in tickets.columns])
    write_parquet(snapshot, run.snapshot("support_tickets"))
    return given


def unanswered_questions(spark: SparkSession, root: str, min_share: float = 0.8) -> DataFrame:
    """What the FAQ lacks: tickets without a confident answer, grouped by like wording."""
    return unanswered_groups(Tables(spark, root).support_tickets, faq_match(spark, root), min_share,
                             RunOutputs(spark, "unanswered_questions"))


def help_articles_by_category(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    return H.help_articles(Tables(spark, root).faq, category)


_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

QUERY_TOKENS_SQL = f"""
SELECT id, list_filter(coalesce(regexp_extract_all(lower(description), '{TOKEN_PATTERN}'), []),
                       lambda t: NOT list_contains({_STOP_LIST}, t)) AS tokens
FROM support_tickets
"""

FAQ_TFIDF_SQL = f"""
WITH t AS (SELECT id AS faq_id, unnest(regexp_extract_all(lower(question), '{TOKEN_PATTERN}'))
                  AS term FROM faq),
tf AS (SELECT faq_id, term, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
r AS (SELECT tf.faq_id, tf.term, tf.tf,
             ln((1 + (SELECT count(*) FROM faq)) / (1 + df.df)) + 1 AS idf
      FROM tf JOIN df USING (term))
SELECT faq_id, term, tf::BIGINT AS tf, idf,
       tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY faq_id)) AS weight
FROM r
"""

FAQ_MATCH_SQL = f"""
WITH w AS ({FAQ_TFIDF_SQL}),
idf AS (SELECT DISTINCT term, idf FROM w),
q AS (SELECT id, unnest(tokens) AS term FROM ({QUERY_TOKENS_SQL})),
qc AS (SELECT q.id, q.term, count(*) * any_value(idf.idf) AS raw
       FROM q JOIN idf USING (term) GROUP BY 1, 2),
qw AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS wq FROM qc),
s AS (SELECT qw.id, w.faq_id, round(sum(qw.wq * w.weight), 9) AS score
      FROM qw JOIN w USING (term) GROUP BY 1, 2),
b AS (SELECT id, faq_id, score FROM s
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, faq_id) = 1),
m AS (SELECT t.id, coalesce(b.faq_id, (SELECT min(id) FROM faq)) AS faq_id,
             coalesce(b.score, 0.0) AS confidence
      FROM support_tickets t LEFT JOIN b USING (id))
SELECT m.id, m.faq_id, m.confidence, m.confidence <= 0.7 AS needs_human,
       CASE WHEN m.confidence <= 0.7 THEN '{H.FALLBACK_ANSWER.replace("'", "''")}'
            ELSE f.answer END AS answer
FROM m LEFT JOIN faq f ON f.id = m.faq_id
"""

TICKET_AUTO_RESOLUTION_SQL = f"""
SELECT m.id, m.faq_id, m.confidence, 'resolved' AS status, f.answer AS resolution
FROM ({FAQ_MATCH_SQL}) m JOIN support_tickets t ON t.id = m.id
LEFT JOIN faq f ON f.id = m.faq_id
WHERE t.status = 'open' AND NOT m.needs_human AND m.confidence > 0.9
"""

TICKET_ASSIGNMENT_SQL = """
WITH u AS (
  SELECT t.*, a.id AS holder FROM support_tickets t LEFT JOIN administrators a ON a.id = t.assigned_to
  WHERE t.status IN ('open', 'in_progress')),
w AS (
  SELECT *, row_number() OVER (
           PARTITION BY category
           ORDER BY CASE coalesce(priority, 'medium') WHEN 'urgent' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
                    WHEN 'low' THEN 4 ELSE 5 END, created_at NULLS LAST, id) AS k
  FROM u WHERE holder IS NULL),
n AS (SELECT category, count(*) AS n FROM w GROUP BY 1),
loads AS (
  SELECT n.category, n.n, a.id AS admin_id,
         (SELECT count(*) FROM u WHERE u.holder = a.id AND u.category IS NOT DISTINCT FROM n.category) AS load
  FROM n CROSS JOIN administrators a),
places AS (SELECT category, admin_id, unnest(range(load, load + n)) AS level FROM loads),
q AS (SELECT category, admin_id, row_number() OVER (PARTITION BY category ORDER BY level, admin_id) AS k FROM places)
SELECT w.id AS ticket_id, w.category, w.priority, q.admin_id AS assigned_to
FROM w LEFT JOIN q ON q.k = w.k AND q.category IS NOT DISTINCT FROM w.category
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH RECURSIVE t AS (
  SELECT id, list_sort(list_distinct(tokens)) AS terms
  FROM ({FAQ_MATCH_SQL}) m JOIN ({QUERY_TOKENS_SQL}) q USING (id) WHERE needs_human AND len(tokens) > 0),
s AS (SELECT terms, min(id) AS id FROM t GROUP BY 1),
l AS (
  SELECT x.id AS a, y.id AS b FROM s x JOIN s y
  ON 10 * len(list_intersect(x.terms, y.terms)) >= 8 * len(list_distinct(list_concat(x.terms, y.terms)))),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
g AS (SELECT a AS set_id, min(b) AS group_id FROM r GROUP BY 1),
c AS (
  SELECT group_id, count(*) AS tickets, count(DISTINCT k.student_id) AS students, min(k.created_at) AS first_asked,
         max(k.created_at) AS last_asked
  FROM t JOIN s USING (terms) JOIN g ON g.set_id = s.id JOIN support_tickets k ON k.id = t.id GROUP BY 1)
SELECT group_id, k.description AS question, tickets, students, first_asked, last_asked
FROM c JOIN support_tickets k ON k.id = c.group_id WHERE tickets > 1
"""
