"""Help desk: TF-IDF matching of ticket text to FAQ questions.

Vectors are long tables ``(doc, term, weight)``. A similarity is a join on
term followed by a sum per (ticket, FAQ) pair, so only pairs that share a
term are ever formed; the FAQ side is a small fixed table that the planner
broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import ENGLISH_STOP_WORDS, tokens, without_stop_words

FALLBACK_ANSWER = ("I'm not quite sure about this. Would you like me to create a support "
                   "ticket for you?")


def query_tokens(tickets: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    return tickets.select("id", without_stop_words(tokens(F.col("description")), stop_words)
                          .alias("tokens"))


def faq_tfidf(faq: DataFrame) -> DataFrame:
    """Per (faq_id, term): raw count, smoothed idf ln((1+n)/(1+df)) + 1, L2-normalised weight.

    Every FAQ row counts as a document, repeated questions included; stop
    words are kept on this side.
    """
    n = faq.count()
    terms = (faq.select(F.col("id").alias("faq_id"), F.explode(tokens(F.col("question")))
                        .alias("term"))
             .groupBy("faq_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0 + n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    raw = terms.join(df, "term").select("faq_id", "term", "tf", idf.alias("idf"),
                                        (F.col("tf") * idf).alias("raw"))
    norms = raw.groupBy("faq_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return (raw.join(norms, "faq_id")
            .select("faq_id", "term", "tf", "idf", (F.col("raw") / F.col("norm")).alias("weight")))


def match_tickets(tickets: DataFrame, faq: DataFrame, tfidf: DataFrame,
                  threshold: float = 0.7, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Best FAQ per ticket by cosine of TF-IDF vectors.

    Query terms outside the FAQ vocabulary drop out before normalising.
    Scores are rounded to 9 places; ties and tickets sharing no term go to
    the lowest FAQ id. Above ``threshold`` the FAQ answer is given, otherwise
    the fallback text and ``needs_human``.
    """
    idf = tfidf.select("term", "idf").distinct()
    q = (query_tokens(tickets, stop_words).select("id", F.explode("tokens").alias("term"))
         .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
         .join(idf, "term")
         .select("id", "term", (F.col("tf") * F.col("idf")).alias("raw")))
    qnorm = q.groupBy("id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    qw = q.join(qnorm, "id").select("id", "term", (F.col("raw") / F.col("norm")).alias("wq"))
    scores = (qw.join(tfidf.select("faq_id", "term", "weight"), "term")
              .groupBy("id", "faq_id").agg(F.round(F.sum(F.col("wq") * F.col("weight")), 9)
                                           .alias("score")))
    best = scores.groupBy("id").agg(
        F.min(F.struct((-F.col("score")).alias("neg_score"), F.col("faq_id").alias("faq_id")))
        .alias("b"))
    first_faq = faq.agg(F.min("id")).first()[0]
    answers = faq.select(F.col("id").alias("faq_id"), "answer")
    out = (tickets.select("id").join(best, "id", "left")
           .select("id", F.coalesce(F.col("b.faq_id"), F.lit(first_faq)).alias("faq_id"),
                   F.coalesce(-F.col("b.neg_score"), F.lit(0.0)).alias("confidence"))
           .withColumn("needs_human", F.col("confidence") <= F.lit(threshold)))
    return (out.join(answers, "faq_id", "left")
            .select("id", "faq_id", "confidence", "needs_human",
                    F.when(F.col("needs_human"), F.lit(FALLBACK_ANSWER))
                    .otherwise(F.col("answer")).alias("answer")))


def auto_resolutions(tickets: DataFrame, matches: DataFrame, faq: DataFrame,
                     threshold: float = 0.9) -> DataFrame:
    """Open tickets whose match is confident enough to resolve with the FAQ answer."""
    answers = faq.select(F.col("id").alias("faq_id"), F.col("answer").alias("resolution"))
    sure = matches.where(~F.col("needs_human") & (F.col("confidence") > threshold))
    return (tickets.where(F.col("status") == "open").select("id")
            .join(sure.select("id", "faq_id", "confidence"), "id")
            .join(answers, "faq_id", "left")
            .select("id", "faq_id", "confidence", F.lit("resolved").alias("status"), "resolution"))


def help_articles(faq: DataFrame, category: str | None = None) -> DataFrame:
    """FAQ entries as help articles grouped by category, newest (highest id) first.

    The FAQ table carries no creation time, so its id, assigned in order of
    addition, stands in for age.
    """
    rows = faq if category is None else faq.where(F.col("category") == F.lit(category))
    return (rows.select("category", F.col("id").alias("article_id"),
                        F.col("question").alias("title"), F.col("answer").alias("body"))
            .orderBy(F.asc_nulls_last("category"), F.desc("article_id")))


def lookup_tickets(tickets: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct ``ticket_id`` asked for: whether it exists, and its columns or nulls."""
    stored = tickets.withColumnRenamed("id", "ticket_id").withColumn("found", F.lit(True))
    joined = ids.select("ticket_id").distinct().join(stored, "ticket_id", "left")
    rest = [c for c in tickets.columns if c != "id"]
    return joined.select("ticket_id", F.coalesce("found", F.lit(False)).alias("found"), *rest)
