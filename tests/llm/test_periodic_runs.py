"""Runs of repeated words against a search of all starts and periods."""

import random

import numpy as np
import pytest

from campusflow.llm import periodic_runs


def plain_runs(words, least):
    """Every maximal stretch of every period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for stop in range(period, len(words) + 1):
            if stop == len(words) or words[stop] != words[stop - period]:
                if stop - start >= max(2 * period, least):
                    found.setdefault((start, stop), period)
                start = stop - period + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_lyndon(word):
    """Longest prefix of each suffix that is smaller than all its own proper suffixes."""
    return [max(n for n in range(1, len(word) - i + 1)
                if all(word[i:i + n] < word[j:i + n] for j in range(i + 1, i + n))) for i in range(len(word))]


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_lyndon_lengths(letters):
    rng = random.Random(letters)
    for _ in range(150):
        word = [rng.randrange(letters) for _ in range(rng.randint(0, 24))]
        assert periodic_runs.lyndon_lengths(np.array(word, np.int64)) == plain_lyndon(word)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_search_of_all_periods(letters, least):
    rng = random.Random(letters)
    for _ in range(200):
        word = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        at, period = rng.randint(0, len(word)), rng.randint(1, 9)
        word[at:] = (word[at:at + period] * 60)[:len(word) - at]
        assert periodic_runs.runs_of(np.array(word, np.int64), least) == plain_runs(word, least)


def test_structured_words():
    """Fibonacci and Thue-Morse words hold many overlapping runs, or none of exponent above two."""
    one, two = [0], [0, 1]
    while len(two) < 600:
        one, two = two, two + one
    morse = [bin(i).count("1") % 2 for i in range(512)]
    for word in (two, morse, [0] * 500, [0, 1] * 250):
        assert periodic_runs.runs_of(np.array(word), 2) == plain_runs(word, 2)


def test_documents(spark):
    """Made-up texts: nested repeats, several in one text, neighbours that repeat each other, odd and long rows."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a " * 11, "a " * 12, "A a " * 12, "É é " * 9 + "x", "one\ntwo\tthree " * 30_000]
    texts += [" ".join(f"u{i}" for i in range(20))] * 3
    for _ in range(60):
        parts = [(rng.choices("abcdefgh", k=rng.randint(1, 9)) * 9)[:rng.randint(1, 40)] for _ in range(4)]
        texts.append(" ".join(word for part in parts for word in part))
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "x")]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        if len(words) > 10_000:
            runs = [(0, len(words), 3)]
        else:
            runs = plain_runs(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped).decode()
        want.append((doc_id, len(words), runs, kept))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
