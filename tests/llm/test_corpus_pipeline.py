"""The pipeline on its stages' own terms: what goes, what stays, and odd input."""

import corpus_pipeline
import pytest

TEXT = "a quiet river runs past the old mill and on to the sea where the boats wait for the tide {} times a day"


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up documents: copies, near copies, an empty and a null text."""
    words = "north south east west up down left right in out".split()
    rows = [(i, " ".join(f"{w}{i}x{k}" for k, w in enumerate(words * 4)), "en", "web") for i in range(40)]
    rows += [(100 + i, TEXT.format("two"), "en", "books") for i in range(4)] + [(110, TEXT.format("two") + " or so", "en", None)]
    rows += [(120, None, None, None), (121, "", "en", "web"), (122, "", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", "cast(length(text) as int) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").where("false").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_columns_and_one_of_each(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == [*range(40), 100, 120, 121, 122]


def test_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "token_ids"]
    ids = {r.doc_id for r in out.collect()}
    assert ids <= {*range(40), 100} and len(ids) > 20
