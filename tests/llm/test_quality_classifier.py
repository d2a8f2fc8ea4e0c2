"""Ordinal grades: held-out accuracy, ordered thresholds and odd rows."""

import numpy as np

from campusflow.llm import quality_classifier as quality
from campusflow.llm.queries import ratings


def test_recovers_ordered_grades():
    """Made-up documents whose bad words set the grade."""
    rng = np.random.default_rng(2)
    texts, grades = [], []
    for _ in range(1500):
        grade = rng.integers(0, 4)
        bad = ["vile", "awful", "dull"][:3 - grade]
        words = [f"w{n}" for n in rng.integers(0, 3000, rng.integers(5, 80))] + bad
        rng.shuffle(words)
        texts.append(" ".join(words))
        grades.append(grade)
    rows, grades = [quality.features(text) for text in texts], np.array(grades)
    model = quality.fit_ordinal(rows[:1000], grades[:1000], 4)
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(rows[1000:])
    assert (np.diff(above, axis=1) <= 0).all()
    assert (np.round(above.sum(axis=1)) == grades[1000:]).mean() > 0.95


def test_held_out_documents_of_the_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    graded = ratings(spark.read.parquet(f"{root}/labels.parquet"))
    model = quality.fit_ratings(docs, graded.where("doc_id % 3 > 0"))
    held = quality.grade_documents(docs, model).join(graded.where("doc_id % 3 = 0"), "doc_id").toPandas()
    good = held.grade == 2
    assert (held.p_top[good] >= 0.5).mean() > 0.9
    assert held.expected_grade[good].mean() > held.expected_grade[~good].mean() + 0.5


def test_odd_rows(spark):
    rows = [(1, None, "x", 5), (2, "", "y", 5), (2, "", "y", 5), (None, "word " * 300_000, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string, p_top int")
    marks = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 2), (77, 0)], "doc_id long, grade int")
    for given in (marks, marks.where("false")):
        out = quality.grade_documents(docs, quality.fit_ratings(docs, given)).collect()
        assert sorted((r.doc_id or 0, r.grade) for r in out if r.grade) == [(1, "x"), (2, "y"), (2, "y")]
        assert len(out) == 4 and all(0 <= r.p_top <= r.expected_grade for r in out)
    assert quality.grade_documents(docs.where("false"), quality.fit_ratings(docs, marks)).collect() == []
