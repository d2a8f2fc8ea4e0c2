"""Ranked search against plain SQL and against a full count of all scores."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from campusflow.llm import lexical_search, queries
from tests.conftest import assert_same_rows


def terms_of(text):
    return re.findall(lexical_search.TERM, (text or "").translate(str.maketrans(lexical_search.UPPER, lexical_search.LOWER)))


def plain(items, docs, k):
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    many, total = len(counts), sum(c.total() for _, c in counts)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for d, count in counts:
            m = 50 + 50 * count.total() * many // total
            score = 0
            for term in terms & count.keys():
                df = sum(term in c for _, c in counts)
                w = math.floor(1000 * math.log((2 * many + 2) / (2 * df + 1)))
                score += w * (10 ** 9 * count[term] // (1000 * count[term] + 20 * m))
            if score > 0:
                scored.append((-score, -2 ** 63 if d is None else d, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored, key=lambda x: x[:2])[:k], 1)]
    return sorted(out, key=repr)


def test_equals_sql(spark, root):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    assert_same_rows(queries.ranked_documents(spark, root), con, lexical_search.RANKING_SQL)


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_equals_all_scores_on_odd_rows(spark, monkeypatch, shard_bytes):
    """Made-up texts: nulls, no terms, ties, repeated rows and ids, a very long one, many shards and blocks."""
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Straße", "ab"]
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(words, range(1, 45), k=rng.randint(1, 30)))) for i in range(150)]
    docs += [docs[3], docs[3], (None, docs[4][1]), (200, None), (201, ""), (202, "?! --"), (203, "AB,ab;w1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(9)]
    items += [(0, "w39"), items[1], (None, "w5 w6"), (20, None), (21, "unknown"), (22, "...")]
    # the size of a shard is read where tasks run, so shards are cut by the number of input partitions as well
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, score int").repartition(6)
    got = lexical_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), frame, k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(items, docs, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(items, docs).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.rank_documents(items.limit(0), some).collect() == []


def test_pairs_that_never_meet_have_lower_bounds():
    shard = lexical_search.Shard(np.arange(100), np.full(100, 50), 100, 5000, 5)
    shard.lists = {b"a": (np.arange(50), np.full(50, 3)), b"b": (np.arange(50, 100), np.full(50, 3)),
                   b"c": (np.arange(40, 60), np.full(20, 9)), b"d": (np.arange(40, 60), np.full(20, 9))}
    terms = [(b"c", 900), (b"d", 900), (b"a", 400), (b"b", 400)]
    single = {term: int(shard.impacts(term, weight)[1].max()) for term, weight in terms}
    assert shard.bounds(terms[2:])[0] == max(single[b"a"], single[b"b"])
    assert shard.bounds(terms[:2])[0] == single[b"c"] + single[b"d"]
    ids, scores = shard.best(terms)
    assert ids.tolist() == [40, 41, 42, 43, 44] and len(set(scores.tolist())) == 1
