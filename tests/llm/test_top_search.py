"""Exact search against a sort of all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import top_search


def plain(rows, asks, k):
    known = sorted({(i, tuple(v)) for i, v in rows if i is not None and v is not None and None not in v})
    width = max((len(v) for _, v in known), default=0)
    padded = [(i, [*v, *[0] * (width - len(v))]) for i, v in known]
    out = []
    for q, v in padded:
        if asks(q):
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in padded if i != q)[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [3, 100, 2 ** 30])
def test_equals_a_full_sort(spark, monkeypatch, scale):
    """Made-up vectors with many ties, sparse ones, copies and odd rows, over several shards and blocks."""
    monkeypatch.setattr(top_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(top_search, "BLOCK_QUERIES", 20)
    rng = random.Random(scale)
    rows = [(i, [rng.randint(-scale, scale) if rng.random() < 0.7 else 0 for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)]
    rows += [rows[5], (None, rows[1][1]), (900, None), (905, [1, None]), (910, []), (915, [2, 1]), (920, [0] * 20)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_search.top_products(frame, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda q: q % 5 == 0, 5)


def test_few_rows_and_empty_table(spark):
    schema = "vec_id long, vector array<long>"
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], schema)
    assert [tuple(r) for r in top_search.top_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert top_search.top_products(spark.createDataFrame([], schema), F.lit(True)).collect() == []


def test_prunes_rows_that_cannot_compete():
    rng = np.random.default_rng(1)
    rows = rng.integers(-50, 50, (500, 32))
    rows[:20, 0] = 5000
    shard = top_search.Shard(np.arange(500), rows.T.copy())
    query = rng.integers(-50, 50, 32)
    query[0] = 3000
    ids, scores = shard.best(-1, query, 5)
    order = np.lexsort((np.arange(500), -(rows @ query)))[:5]
    assert ids.tolist() == order.tolist() and scores.tolist() == (rows @ query)[order].tolist()
