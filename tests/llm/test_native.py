"""Line removal and source mixing against plain Python."""

import hashlib
from collections import Counter, defaultdict

import pytest

from campusflow.llm import line_dedup, queries, source_mixing

BLANKS = " \t\n\x0b\x0c\r"
FOLD = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def plain_line_dedup(rows, min_chars=40, min_docs=5):
    keys = {d: [line.translate(FOLD).strip(BLANKS) for line in (t or "").split("\n")] for d, t in rows}
    holders = defaultdict(set)
    for d, lines in keys.items():
        for key in lines:
            if len(key) >= min_chars:
                holders[key].add(d)
    out = []
    for d, text in rows:
        kept = [line for line, key in zip((text or "").split("\n"), keys[d])
                if len(holders[key]) < min_docs or d == max(holders[key])]
        out.append((d, len(keys[d]), len(keys[d]) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def documents(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("min_docs", [5, 2])
def test_lines_of_the_table(spark, root, min_docs):
    rows = [r[:2] for r in documents(spark, root)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = line_dedup.drop_shared_lines(frame, min_docs=min_docs).collect()
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in kept)
    assert got == plain_line_dedup(rows, min_docs=min_docs)
    assert sum(r[2] for r in got) > 0


def test_odd_lines(spark):
    """Made-up rows: null, empty, many lines, letters beyond ASCII, repeated rows, a clashing column."""
    line = "The same notice stands on every page of this site."
    rows = [(i, f"{line} \r\nown {i}\n" + "\n" * i) for i in range(6)]
    rows += [(10, None), (11, ""), (12, "\n".join([line.upper(), "x"] * 200)), (13, "É" * 40), (14, "é" * 40)]
    frame = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, n_lines string")
    kept = line_dedup.drop_shared_lines(frame).collect()
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in kept)
    assert got == plain_line_dedup(rows)
    repeated = spark.createDataFrame([(None, line)] * 3 + [(1, line)] * 4, "doc_id long, text string")
    assert Counter((r.doc_id, r.n_dropped) for r in line_dedup.drop_shared_lines(repeated, min_docs=2).collect()) == {
        (None, 1): 3, (1, 0): 4}
    assert line_dedup.drop_shared_lines(frame.limit(0)).collect() == []


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = float(sum(sizes.values())), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            target.update({s: weight[s] * level for s in free})
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_meets_the_targets(spark, root):
    sizes = defaultdict(int)
    source = {}
    for doc_id, text, name in documents(spark, root):
        sizes[name] += len((text or "").encode().split())
        source[doc_id] = name
    want = plain_targets(sizes)
    got = queries.source_mix(spark, root).collect()
    assert len(got) == len(source)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.target == pytest.approx(want[name])
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[name] += r.taken
        largest[name] = max(largest[name], r.size)
    for name in sizes:
        assert abs(taken[name] - want[name]) <= largest[name] + 1e-6
    again = spark.read.parquet(f"{root}/documents.parquet").repartition(7)
    assert sorted((r.doc_id, r.copies * r.size) for r in source_mixing.copy_counts(again).collect()) == sorted(
        (r.doc_id, r.taken) for r in got)


def test_odd_mixes(spark):
    """Made-up rows: null text, source and id, empty texts, one huge text, repeated rows."""
    rows = [(i, "a b c", "x", 1) for i in range(300)] + [(900, "w " * 9000, "y", 1), (901, None, "y", 1), (902, "", None, 1),
                                                       (903, "one two", None, 1), (None, "a", "x", 1), (5, "a b c", "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    counts = source_mixing.copy_counts(frame).collect()
    assert sum(r.n_rows for r in counts) == len(rows)
    assert all(0 <= r.copies <= 3 and (r.size or not r.copies) for r in counts)
    mixed = source_mixing.mix_documents(frame)
    assert mixed.columns == frame.columns
    expected = Counter({r.doc_id: r.copies * r.n_rows for r in counts if r.copies})
    assert Counter(r.doc_id for r in mixed.collect()) == expected
    assert source_mixing.copy_counts(frame.limit(0)).collect() == []
    assert source_mixing.copy_counts(frame.where("doc_id = 902")).first().copies == 0


def test_other_columns_keep_their_values(spark):
    row = (1, "a text", "d", "v", "b", "r", "p")
    frame = spark.createDataFrame([row], "doc_id long, text string, doc string, version string, bitmap string, row string, pos string")
    got = line_dedup.drop_shared_lines(frame)
    assert got.columns == [*frame.columns, "n_lines", "n_dropped"] and tuple(got.first()) == (*row, 1, 0)


def test_lines_are_sorted_within_their_ranges(spark):
    lines = spark.createDataFrame([(1, 0, 7, 8)], "doc long, pos int, h1 long, h2 long")
    plan = line_dedup._shared_lines(lines, 5)._jdf.queryExecution().sparkPlan().toString()
    assert "pos" in plan[plan.index("Window"):plan.index("Window") + 400]
    plan = line_dedup._shared_lines(lines, 5)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Window"):]
    assert below.count("Exchange") == 1 and "rangepartitioning(h1" in below
    assert below.index("Sort") < below.index("Exchange") and "pos" in below[below.index("Sort"):below.index("Exchange")]
