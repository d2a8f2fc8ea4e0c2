"""Preparation of a text corpus for training: from raw documents to token ids.

Every stage takes the documents that the one before kept. Stages are written
as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import byte_bpe, jaccard_join, line_dedup, quality_classifier, source_mixing
from campusflow.llm.queries import ratings
from campusflow.sources.store import RunOutputs, write_and_reload

RANK_FILE = "byte_bpe_50k.tiktoken"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely than not of the best grade; harmful and poor ones go."""
    model = quality_classifier.fit_ratings(docs, ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return quality_classifier.grade_documents(docs, model).where("p_top >= 0.5").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; documents of nothing else go."""
    kept = line_dedup.drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(line_dedup.BLANKS)) == "")
    return kept.where(~F.coalesce(emptied, F.lit(False))).select(*_columns(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: five-word shingles, similarity 0.8."""
    groups = jaccard_join.link_documents(docs, shingle=5, percent=80)
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def _columns(docs: DataFrame) -> list:
    """The columns of the input, with ``n_chars`` brought up to date where there is one."""
    return [F.char_length("text").cast(field.dataType).alias("n_chars") if field.name == "n_chars" else field.name
            for field in docs.schema]


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", one_of_each),
    ("source mixing", mixed),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    out = RunOutputs(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, sf_dir), out.work(f"stage-{number}"))
    return docs
