"""Removal of repeated byte strings against a plain count of all windows."""

import random
from collections import Counter

import pytest

from campusflow.llm import queries, suffix_dedup


def plain(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(text), len(text) - len(kept), runs, kept))
    return sorted(out, key=repr)


def result(frame, **options):
    rows = suffix_dedup.remove_repeats(frame, **options).collect()
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows), key=repr)


@pytest.mark.parametrize("batches", [1, 4])
def test_equals_a_count_of_all_windows(spark, batches):
    """Made-up texts that share passages of many lengths, with repeats inside a text and odd rows."""
    rng = random.Random(batches)

    def fresh(n):
        return "".join(rng.choices("abcdé ", k=n))

    pool = [fresh(rng.choice([10, 19, 20, 21, 25, 40, 90])) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(pool) if rng.random() < 0.4 else fresh(rng.randrange(30)) for _ in range(rng.randrange(9))]
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "a" * 70), (203, "ab" * 40), (204, "xyz" * 9), (7, rows[7][1]),
             (None, rows[9][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(frame, length=20, batches=batches) == plain(rows, 20)


def test_documents_of_the_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("length(text) < 6000").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = result(docs)
    assert got == plain(rows, 400)
    assert sum(r[2] for r in got) > 0


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []


def test_long_text_and_a_cut_character(spark, tmp_path):
    """Made-up texts: one of a million characters that holds another, a cut inside a character, clashing columns."""
    rng = random.Random(6)
    part = "".join(rng.choices("abcdefgh ", k=500))
    rows = [(1, "".join(rng.choices("ijklmnop ", k=1_000_000)) + "é" + part, 1), (2, "è" + part, 2), (3, "own", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, prefix int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_bytes(spark, str(tmp_path)).collect()}
    assert [(got[i].n_removed, got[i].n_spans) for i in (1, 2, 3)] == [(500, 1), (500, 1), (0, 0)]
    assert got[2].text == "è" and got[1].text == rows[0][1][:1_000_001] and got[3].text == "own"
    halves = [(1, "é" + part, 1), (2, "ũ" + part, 2)]  # both first characters end in the same byte
    spark.createDataFrame(halves, "doc_id long, text string, prefix int").write.parquet(f"{tmp_path}/cut/documents.parquet")
    assert [r.text for r in queries.repeated_bytes(spark, f"{tmp_path}/cut").collect()] == ["�"] * 2
