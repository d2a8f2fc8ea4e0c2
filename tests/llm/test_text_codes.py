"""Byte-pair encoding against the tiktoken library, and fingerprints against exact similarities."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from campusflow.llm import byte_bpe, fingerprints, queries

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return byte_bpe.ByteBpe(file.read())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_pieces_and_merges_equal_the_library(codec, library):
    """Made-up strings of characters that decide where pieces end."""
    rng = random.Random(2)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", " ", "  ", "\n", "\t", " ", "a", "Z", "é", "1", "²", "!", "日本",
             "🙂", "́", "l", "v", "\r\n", "<|endoftext|>", "Ɤ", "x" * 70]
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20)]
        ids, ends = codec.encode(texts)
        for text, begin, end in zip(texts, np.r_[0, ends], ends):
            assert ids[begin:end].tolist() == library.encode_ordinary(text), text
            assert codec.decode(ids[begin:end].tolist()) == text.encode()


def test_documents_round_trip(spark, root, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = queries.token_digests(spark, root, RANKS).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_texts_encode(spark):
    rows = [(None, "a"), (1, None), (1, ""), (2, "word " * 300_000), (2, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(frame, RANKS), RANKS).collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in decoded) == Counter((i, (t or "").encode()) for i, t in rows)
    assert byte_bpe.encode_documents(frame.limit(0), RANKS).collect() == []


def similarity(one, other):
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_the_similarity():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    for kept in (0, 30, 80, 115, 120):
        one = rng.choices(vocabulary, k=120)
        other = one[:kept] + rng.choices(vocabulary, k=120 - kept)
        a, b = fingerprints.fingerprints([" ".join(one), " ".join(other)], 4096)
        assert abs(fingerprints.likeness(a, b) - similarity(" ".join(one), " ".join(other))) < 0.04


def test_fingerprints_of_the_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr(
        "doc_id", "text", "lead(text) over (order by doc_id) as following", "upper(text) as capitals")
    texts = {r.doc_id: (r.text or "", r.following or "") for r in docs.collect()}
    got = fingerprints.compare_texts(docs, "text", ("following", "capitals")).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    by_text = {}
    for r in got:
        assert by_text.setdefault(texts[r.doc_id][0], r.fingerprint) == r.fingerprint
    errors = [r.near_following - similarity(*(text.lower() for text in texts[r.doc_id])) for r in got if all(texts[r.doc_id])]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.08


def test_odd_fingerprints(spark):
    """Null, empty, repeated and very long texts, and columns named like those of the result's making."""
    rows = [(None, "x y", None, 1), (3, None, "", 2), (5, "one", "one", 3), (5, "one", "one", 3), (9, "z " * 2_000_000, "Z", 4)]
    frame = spark.createDataFrame(rows, "doc_id long, body string, text string, other_0 int")
    got = fingerprints.compare_texts(frame, "body", ("text",)).collect()
    assert Counter((r.doc_id, r.other_0) for r in got) == Counter((r[0], r[3]) for r in rows)
    near = {r.doc_id: r.near_text for r in got}
    assert near[3] == near[5] == 1 and near[None] == 0 and near[9] < 0.2
    assert fingerprints.compare_texts(frame.limit(0), "body").columns == ["doc_id", "text", "other_0", "fingerprint"]
