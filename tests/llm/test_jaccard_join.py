"""The similarity join against a plain comparison of all pairs."""

import random

import numpy as np
import pytest

from campusflow.llm import jaccard_join as J
from campusflow.llm.hashing import shingle_set

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, shingle, percent):
    sets = [set(shingle_set(text, shingle).tolist()) for _, text, *_ in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                parent[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, *_) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, *_) in enumerate(rows))


def edited_copies(seed=3):
    """Made-up texts: unrelated ones, chains of small edits, exact copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 12, 40, 200]))) for _ in range(60)]
    for _ in range(140):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "É a", "é a", "x " * 5000]
    return [(1000 - i, text, "clashing name") for i, text in enumerate(texts)]


@pytest.mark.parametrize("shingle,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, shingle, percent):
    rows = edited_copies()
    got = J.link_documents(spark.createDataFrame(rows, SCHEMA), shingle, percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, shingle, percent)


def test_large_group_is_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(J, "BLOCK", 4)
    rows = edited_copies(5)
    got = J.link_documents(spark.createDataFrame(rows, SCHEMA), 3, 90)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert J.link_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (9, 15, 60, 400, 3000):
        base = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        for percent in (80, 90):
            drop = len(base) * (100 - percent) // 100
            other = np.sort(base[drop:])
            assert set(J.signatures(base, percent).tolist()) & set(J.signatures(other, percent).tolist())
            distance = J.sketch_distance(np.frombuffer(J.parity_sketch(base, percent), np.uint8),
                                         np.frombuffer(J.parity_sketch(other, percent), np.uint8))
            assert distance <= drop <= J.allowed_difference(len(base) + len(other), percent)


def test_partner_two_bands_away():
    large = np.random.default_rng(8).integers(1, 1 << 63, 18, np.int64).astype(np.uint64)
    assert np.isin(J.signatures(large[:11], 60), J.signatures(large, 60)).any()


def test_null_ids_and_ids_with_several_texts(spark):
    """Made-up texts, each with a copy that lacks the last word."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("lake", "hill", "road")]
    short = [text.rsplit(" ", 1)[0] for text in texts]
    rows = [(None, texts[0]), (7, short[0]), (5, texts[1]), (5, texts[2]), (3, short[1]), (4, short[2])]
    got = J.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 38, 7), (7, 37, 7), (5, 38, 3), (5, 38, 4), (3, 37, 3), (4, 37, 4)], key=str)


def test_unrelated_sets_rarely_share_a_signature():
    """Sets without a common element; what many of them shared would be compared in all pairs."""
    rng = np.random.default_rng(3)
    signed = np.concatenate([J.signatures(rng.integers(0, 1 << 63, 100, dtype=np.uint64), 80) for _ in range(3000)])
    assert np.unique(signed, return_counts=True)[1].max() < 8


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 150, 700, 3000] * 5:
        kept = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        spare = rng.integers(0, 1 << 63, 100 * size // percent - size, dtype=np.uint64)
        cut = int(rng.integers(0, len(spare) + 1))
        one, other = np.concatenate([kept, spare[:cut]]), np.concatenate([kept, spare[cut:]])
        assert len(np.intersect1d(J.signatures(one, percent), J.signatures(other, percent)))
