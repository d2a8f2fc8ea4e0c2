"""Corpus queries: each reads whole tables, runs one operator and returns its result per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (byte_bpe, fingerprints, graph_search, jaccard_join, lexical_search, license_scan, line_dedup,
                            periodic_runs, quality_classifier, sentence_dedup, source_mixing, suffix_dedup, top_search)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it loses as boilerplate, and the hash of what stays."""
    kept = line_dedup.drop_shared_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(_table(spark, root, "documents"), shingle=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from each document."""
    counts = source_mixing.copy_counts(_table(spark, root, "documents"))
    rows = counts.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def token_digests(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Token count of each document, with hashes of its ids and of the text they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, root, "documents"), path)
    return byte_bpe.decode_documents(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_reactions(rows: DataFrame) -> DataFrame:
    """How fingerprints react when a document's ``text`` is ``edited``, and when it is another one, the ``next``."""
    rows = rows.select("doc_id", "text", "edited", "next", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"))
    return fingerprints.compare_texts(rows, "text", ("edited", "next")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes lost to strings of 400 bytes that occur elsewhere, and what remains.

    Where a cut goes through a character, ``text`` has a replacement character for its bytes.
    """
    kept = suffix_dedup.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def passages_once(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return sentence_dedup.drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their places."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from two yes-or-no labels: 0 harmful, 1 poor, 2 good."""
    harmful, good = F.coalesce("toxic", F.lit(0)) > 0, F.col("quality") > 0
    return labels.select("doc_id", F.when(harmful, 0).when(good, 2).when(~good, 1).alias("grade"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the probability of the best grade, and whether to keep it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality_classifier.fit_ratings(docs, ratings(_table(spark, root, "labels")))
    graded = quality_classifier.grade_documents(docs, model)
    return graded.select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("keep"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth one, in steps of 1/256 per component."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = _table(spark, root, "embeddings").where(finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_search.top_products(rows, F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark item, the fifty documents that share most with it."""
    return lexical_search.rank_documents(_table(spark, root, "benchmark"), _table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of largest cosine found for every fiftieth one."""
    return graph_search.nearest_by_cosine(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, vector_col="embedding")


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Per document, its longest run of repeated words, and hashes of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    longest = F.get(F.array_sort(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("order"), run["start"], run["period"], run["length"]))), F.lit(0))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
