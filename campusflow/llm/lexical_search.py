"""Ranked search for documents by the terms they share with a text, with MaxScore over pairs of terms.

An index cuts the documents into shards and keeps, for each term of a shard,
the documents that hold it. A query's terms are taken in pairs. For every pair,
a shard intersects the two lists once and stores the most that both terms
together add to any score. These joint bounds are lower than the sum of the two
single ones, as rare terms seldom meet in one document. Pairs whose bounds
together stay below the score to beat are not traversed: they are only probed
for documents that other pairs found and that can still win.

A few shards are searched first. Their best scores are the scores to beat in
all others, which then return few documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.hashing import PLAIN
from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

#: A term is a run of ASCII letters, ASCII digits and any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of text in a shard, about; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
#: Texts searched for at once; more are dealt out over blocks of this size.
BLOCK_QUERIES = 1000
#: Bytes of one text that are split into terms at a time.
PIECE_BYTES = 1 << 20
#: A shard has one row per term, and one without a term that lists its documents with their lengths.
INDEX = "shard long, term binary, places array<int>, counts array<int>, doc_ids array<long>"
NO_ID = -2 ** 63

RANKING_SQL = """
WITH words AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms
    FROM documents),
lengths AS (SELECT doc_id, len(terms)::BIGINT AS n FROM words WHERE len(terms) > 0),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths),
postings AS (SELECT term, doc_id, count(*)::BIGINT AS tf
             FROM (SELECT doc_id, unnest(terms) AS term FROM words) GROUP BY ALL),
wanted AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM benchmark),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM postings, totals GROUP BY term, docs),
scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""


def index_documents(docs: DataFrame, out: RunOutputs, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` and return it; its columns are those of ``INDEX``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return write_and_reload(rows.mapInArrow(_shards, INDEX), out.work("index"))


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50, item_col: str = "item_id",
                   item_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for every item, the ``k`` documents of highest score above 0.

    A document's score adds, for each distinct term it shares with the item,
    the term's weight times a share of at most a million that grows with its
    count and falls with the document's length. Equal scores go by id, null
    first. Null and empty texts have no terms and are in no result. Items under
    one id are one item with the terms of all; repeated documents are ranked
    one by one. Other columns are ignored.
    """
    out = RunOutputs(docs.sparkSession, "lexical_search")
    index = index_documents(docs, out, id_col, text_col)
    heads = index.where("term is null")
    n_shards, n_docs, n_terms = heads.select(
        F.size(F.filter("counts", lambda n: n > 0)).alias("docs"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("terms"),
    ).agg(F.count(F.lit(1)), F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    asked = _asked_terms(items, item_col, item_text)
    n_blocks = -(-asked.select("item_id").distinct().count() // BLOCK_QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int"))
    postings = write_and_reload(
        index.join(asked.select("block", "term").distinct(), "term")
        .select("shard", "block", "term", "places", "counts", F.lit(None).cast("array<long>").alias("doc_ids")),
        out.work("postings"))
    holders = F.sum(F.size("places"))
    weight = F.floor(1000 * F.log((2 * n_docs + F.lit(2.0)) / (2 * holders + F.lit(1.0)))).cast("long")
    weights = postings.groupBy("block", "term").agg(weight.alias("weight")).where("weight > 0")
    queries = write_and_reload(
        asked.join(weights, ["block", "term"]).groupBy("block", "item_id")
        .agg(F.sort_array(F.collect_list(F.struct("weight", "term")), asc=False).alias("terms")), out.work("queries"))
    lists = heads.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(*postings.columns)

    def search(chosen: str, queries: DataFrame) -> DataFrame:
        """Best documents of the chosen shards; a shard's list of documents brings the queries along."""
        packed = queries.groupBy("block").agg(F.collect_list(F.struct("item_id", "terms", "to_beat")).alias("queries"))
        rows = lists.where(chosen).join(packed, "block").unionByName(
            postings.where(chosen), allowMissingColumns=True)
        return rows.groupBy("shard", "block").applyInArrow(
            lambda table: _search(table, k, n_docs, n_terms), "item_id long, doc_id long, score long")

    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    early = f"pmod(xxhash64(shard), {max(1, math.isqrt(n_shards))}) = 0"
    first = write_and_reload(
        search(early, queries.withColumn("to_beat", F.lit(1).cast("long")))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank"), out.work("first"))
    reached = first.groupBy("item_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
    known = queries.join(reached, queries["item_id"].eqNullSafe(reached["item_id"]), "left").select(
        queries["*"], F.coalesce("least", F.lit(1)).cast("long").alias("to_beat"))
    found = first.unionByName(search(f"not {early}", known))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def _asked_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    terms = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(TERM), F.lit(0))
    found = items.select(F.col(item_col).cast("long").alias("item_id"), F.explode(terms).alias("term"))
    return found.withColumn("term", F.col("term").cast("binary")).distinct()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Invert the documents of a task, shard by shard."""
    task, number, builder = TaskContext.get().partitionId(), 0, _ShardBuilder()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            builder.add(doc_id, text.as_py())
            if builder.size >= SHARD_BYTES:
                yield builder.rows(task << 32 | number)
                number, builder = number + 1, _ShardBuilder()
    if builder.ids:
        yield builder.rows(task << 32 | number)


class _ShardBuilder:
    """Collects the term numbers of some documents and turns them into lists by term."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids: list[int] = []
        self.found: list[np.ndarray] = []
        self.lengths: list[int] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        text, begin, parts = text.translate(PLAIN), 0, []
        while begin < len(text):
            end = text.find(b" ", begin + PIECE_BYTES)
            words = text[begin:end if end >= 0 else len(text)].split()
            parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            begin = end if end >= 0 else len(text)
        self.ids.append(doc_id)
        self.found += parts
        self.lengths.append(sum(map(len, parts)))
        self.size += len(text)

    def rows(self, shard: int) -> pa.RecordBatch:
        many = len(self.ids)
        terms = np.concatenate(self.found or [np.zeros(0, np.int32)]).astype(np.int64)
        keys, counts = np.unique(terms * many + np.repeat(np.arange(many), self.lengths), return_counts=True)
        ends = np.searchsorted(keys, np.arange(1, len(self.numbers) + 1) * many)
        heads = np.r_[0, 0, ends]  # the first row lists the documents
        places = pa.ListArray.from_arrays(pa.array(heads, pa.int32()), pa.array((keys % many).astype(np.int32)))
        counts = np.r_[self.lengths, counts].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(heads) - 1, shard)), pa.array([None, *self.numbers], pa.binary()), places,
             pa.ListArray.from_arrays(pa.array(np.r_[0, many, many + ends], pa.int32()), pa.array(counts)),
             pa.array([self.ids, *[None] * len(ends)], pa.list_(pa.int64()))],
            ["shard", "term", "places", "counts", "doc_ids"])


def _search(table: pa.Table, k: int, n_docs: int, n_terms: int) -> pa.Table:
    """The best documents of one shard for each query of one block."""
    rows = table.select(["term", "places", "counts"]).to_batches()
    shard = None
    found = [(np.zeros(0, np.int64),) * 2]
    items: list[int | None] = []
    for row in table.select(["doc_ids", "counts", "queries"]).filter(table["term"].is_null()).to_pylist():
        shard = Shard(np.array(row["doc_ids"]), np.array(row["counts"], np.int64), n_docs, n_terms, k)
        queries = row["queries"]
    if shard is None:
        return pa.table({"item_id": pa.array([], pa.int64()), "doc_id": found[0][0], "score": found[0][1]})
    for batch in rows:
        for term, places, counts in zip(*(batch.column(i) for i in range(3))):
            if term.is_valid:
                shard.lists[term.as_py()] = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
    for query in queries:
        ids, scores = shard.best([(t["term"], t["weight"]) for t in query["terms"]], query["to_beat"])
        items += [query["item_id"]] * len(ids)
        found.append((ids, scores))
    ids, scores = map(np.concatenate, zip(*found))
    return pa.table({"item_id": pa.array(items, pa.int64()), "doc_id": ids, "score": scores})


class Shard:
    """Lists of some documents by term, with what single terms and pairs of them add to scores."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.ids, self.k = ids, k
        self.damping = 20 * (50 + 50 * lengths * n_docs // max(n_terms, 1))
        self.lists: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.added: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.pairs: dict[tuple[bytes, ...], tuple[int, int]] = {}

    def impacts(self, term: bytes, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents that hold a term, and what it adds to their scores."""
        if term not in self.added:
            places, counts = self.lists[term]
            self.added[term] = places, weight * (10 ** 9 * counts // (1000 * counts + self.damping[places]))
        return self.added[term]

    def bounds(self, terms: list[tuple[bytes, int]]) -> tuple[int, int]:
        """The most that one or two terms add together, and a score that ``k`` documents reach by them."""
        key = tuple(term for term, _ in terms)
        if key not in self.pairs:
            lists = [self.impacts(*term) for term in terms]
            if len(lists) == 2:
                _, one, other = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
                lists.append((one, lists[0][1][one] + lists[1][1][other]))
            self.pairs[key] = (max(int(added.max(initial=0)) for _, added in lists),
                               max(self._reached(added) for _, added in lists))
        return self.pairs[key]

    def _reached(self, scores: np.ndarray) -> int:
        return int(np.partition(scores, -self.k)[-self.k]) if len(scores) >= self.k else 0

    def best(self, terms: list[tuple[bytes, int]], to_beat: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, best first, without those below ``to_beat``."""
        pairs = [[t for t in terms[i:i + 2] if t[0] in self.lists] for i in range(0, len(terms), 2)]
        ranked = sorted(((*self.bounds(pair), pair) for pair in pairs if pair), key=lambda p: -p[0])
        most = [bound for bound, _, _ in ranked]
        to_beat = max([to_beat, *(reached for _, reached, _ in ranked)])
        rest = np.cumsum([0, *most[::-1]])[::-1]  # rest[m]: the most that pairs from m on add
        essential = int(np.argmax(rest < to_beat))
        scores = np.zeros(len(self.ids), np.int64)
        for _, _, pair in ranked[:essential]:
            for term in pair:
                places, added = self.impacts(*term)
                scores[places] += added
        rows = np.flatnonzero((scores > 0) & (scores + rest[essential] >= to_beat))
        scores = scores[rows]
        for number in range(essential, len(ranked)):
            to_beat = max(to_beat, self._reached(scores))
            competes = scores + rest[number] >= to_beat
            rows, scores = rows[competes], scores[competes]
            for term in ranked[number][2]:
                places, added = self.impacts(*term)
                at = np.minimum(np.searchsorted(places, rows), len(places) - 1)
                scores = scores + np.where(places[at] == rows, added[at], 0)
        rows, scores = rows[scores >= to_beat], scores[scores >= to_beat]
        order = np.lexsort((self.ids[rows], -scores))[:self.k]
        return self.ids[rows[order]], scores[order]
