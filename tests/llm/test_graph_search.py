"""Graph search against the cosines of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import graph_search, queries


def all_cosines(rows, asks, k):
    width = max(len(v) for _, v in rows)
    ids = np.array([i for i, _ in rows])
    matrix = np.array([[*v, *[0.0] * (width - len(v))] for _, v in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero([asks(i) for i in ids]):
        scores = unit @ unit[i]
        others = np.flatnonzero(ids != ids[i])
        order = others[np.lexsort((ids[others], -scores[others].round(12)))[:k]]
        out[int(ids[i])] = [(int(ids[j]), round(float(scores[j]), 9)) for j in order]
    return out


def listed(frame):
    out = {}
    for row in sorted(frame.collect()):
        out.setdefault(row.query_id, []).append((row.vec_id, round(row.score, 9)))
        assert row.rank == len(out[row.query_id])
    return out


def recall(got, want):
    """Share of the right neighbours found; one of equal score is as good."""
    hits = sum(score >= want[q][-1][1] for q in want for _, score in got.get(q, []))
    return hits / sum(map(len, want.values()))


def test_recall_on_the_table(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r[0], r[1]) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    assert recall(listed(queries.similar_vectors(spark, root)), all_cosines(rows, lambda i: i % 50 == 0, 5)) >= 0.95


@pytest.mark.parametrize("kind", ["spread", "clustered"])
def test_recall_over_shards(spark, monkeypatch, kind):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 1500)
    monkeypatch.setattr(graph_search, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(7)
    points = rng.normal(size=(4000, 24))
    if kind == "clustered":
        points = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.05 * points
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = listed(graph_search.nearest_by_cosine(frame, F.col("vec_id") % 50 == 0))
    assert recall(got, all_cosines(rows, lambda i: i % 50 == 0, 5)) >= 0.95


def test_copies_and_odd_rows(spark):
    """Made-up vectors: many copies, opposite, long and short ones, tiny and huge numbers, unusable rows."""
    same = [3.0, 4.0]
    rows = [(i, same) for i in range(100, 0, -1)] + [(101, [4.0, 3.0]), (102, [-3.0, -4.0]), (103, [3.0]), (104, [3.0, 4.0, 0.0])]
    rows += [(105, [5e-200, 1e-200]), (106, [5e200, 1e200]), (7, same)]
    odd = [(None, same), (200, None), (201, []), (202, [0.0, 0.0]), (203, [1.0, None]), (204, [float("nan"), 1.0]), (205, [float("inf"), 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<double>, score string")
    got = listed(graph_search.nearest_by_cosine(frame, F.col("vec_id").isin(1, 50, 103, 106, 202)))
    assert got[1] == [(i, 1.0) for i in (2, 3, 4, 5, 6)] and got[50] == [(i, 1.0) for i in (1, 2, 3, 4, 5)]
    assert got[103] == [(105, 0.980580676), (106, 0.980580676), (101, 0.8), (1, 0.6), (2, 0.6)]
    assert [i for i, _ in got[106]] == [105, 103, 101, 1, 2] and got.keys() == {1, 50, 103, 106}


def test_few_rows_and_empty_table(spark):
    schema = "vec_id long, vector array<double>"
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0])], schema)
    assert listed(graph_search.nearest_by_cosine(two, F.col("vec_id") == 0)) == {0: [(1, 0.0)]}
    assert graph_search.nearest_by_cosine(two.limit(0), F.lit(True)).collect() == []
