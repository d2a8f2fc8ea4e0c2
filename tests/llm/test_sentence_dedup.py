"""Removal of repeated passages against a plain loop over all runs."""

import random

from campusflow.llm.sentence_dedup import drop_repeated_passages, split_sentences


def plain(rows, sentences, words, alone):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        parts = [" ".join(part.split()) for part in split_sentences(text)]
        gone = [False] * len(parts)
        for i in range(len(parts)):
            for j in range(i + 1, len(parts) + 1):
                size = len(" ".join(parts[i:j]).split())
                if size >= words and j - i >= min(sentences, len(parts)) or j - i == 1 and size >= alone:
                    run = tuple(parts[i:j])
                    if run in seen:
                        gone[i:j] = [True] * (j - i)
                    seen.add(run)
        out.append((doc_id, "".join(p for p, g in zip(split_sentences(text), gone) if not g), len(parts), sum(gone)))
    return out


def test_equals_a_plain_loop(spark):
    """Made-up sentences, some of them shared between documents in passages of several lengths."""
    rng = random.Random(3)

    def sentence():
        return " ".join(rng.choices(["one", "two", "tree", "lake", "río"], k=rng.randrange(1, 9))) + rng.choice(". ! ?".split())

    pool = [" ".join(sentence() for _ in range(rng.randrange(1, 7))) for _ in range(15)]
    rows = []
    for i in range(150):
        parts = [rng.choice(pool) if rng.random() < 0.4 else sentence() for _ in range(rng.randrange(1, 9))]
        rows.append((i, rng.choice([" ", "\n"]).join(parts)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for sentences, words, alone in (2, 8, 8), (2, 12, 50), (3, 8, 7):
        got = drop_repeated_passages(frame, sentences, words, alone=alone).collect()
        assert sorted(map(tuple, got)) == plain(rows, sentences, words, alone)
        assert any(r.n_removed for r in got)


def test_odd_rows(spark):
    long = "this single sentence has more than enough words to make a run of its own in the end of the whole day"
    rows = [(1, long, "a", 9), (2, long, "b", 9), (2, long, "b", 9), (3, None, None, 9), (4, "", "c", 9), (5, "Yes.", "d", 9),
            (6, "Yes.", "e", 9), (None, long + ". More.", "f", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string, n_removed int")
    got = {(r.doc_id, r.start): (r.text, r.n_sentences, r.n_removed) for r in drop_repeated_passages(frame).collect()}
    assert got == {(1, "a"): (long, 1, 0), (2, "b"): ("", 1, 1), (3, None): (None, 0, 0), (4, "c"): ("", 0, 0),
                   (5, "d"): ("Yes.", 1, 0), (6, "e"): ("Yes.", 1, 0), (None, "f"): (long + ". More.", 2, 0)}
    assert drop_repeated_passages(frame.where("false")).collect() == []


def test_long_sentence_between_others(spark):
    """Made-up texts that share one sentence of 50 words and one of 49."""
    long, short = (" ".join(f"{name}{i}" for i in range(n)) + ". " for name, n in (("stone", 50), ("wave", 49)))
    rows = [(1, f"It rains. {long}We left. {short}Then home."), (2, f"No wind. {long}They stay. {short}All sleep.")]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(*rows[0], 5, 0), (2, f"No wind. They stay. {short}All sleep.", 5, 1)]


def test_exact_copies_end_up_empty(spark):
    """Made-up texts of 20 words and more, many of which close with short sentences."""
    rng = random.Random(4)
    texts = []
    for i in range(60):
        sizes = [20, *(rng.randrange(1, 16) for _ in range(rng.randrange(6)))]
        rng.shuffle(sizes)
        texts.append(" ".join(" ".join(f"w{rng.randrange(9999)}" for _ in range(n)) + "." for n in sizes))
    frame = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_passages(frame).collect()}
    assert [got[i] for i in range(120)] == texts + [""] * 60


def test_very_long_text_and_clashing_columns(spark):
    """Made-up text of a million words, and columns named like the ones used inside."""
    rng = random.Random(9)
    long = " ".join(" ".join(f"w{rng.randrange(99999)}" for _ in range(10)) + "." for _ in range(100_000))
    rows = [(1, long, "d", "c", "r"), (2, "Before. " + long, "d", "c", "r"), (3, "Alone.", "d", "c", "r")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, doc string, covered string, row string")
    got = sorted(drop_repeated_passages(frame).collect())
    assert [tuple(r) for r in got] == [(*rows[0], 100_000, 0), (2, "Before. ", "d", "c", "r", 100_001, 100_000), (*rows[2], 1, 0)]
