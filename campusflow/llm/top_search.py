"""Exact search for the highest inner products, with MaxScore pruning.

The terms of a query are the dimensions where it is not zero. A shard of rows
keeps one posting column per term, and from the column's extremes comes the
most that the term can add to a score. The terms with the largest bounds are
essential: no row reaches the query's threshold on the others alone. Essential
postings are read for all rows; the other terms are probed only for rows that
can still reach the threshold. Shard results merge to the overall best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

#: Rows of a shard and queries of a block, on average; one task holds one of each at a time.
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
#: Terms that are probed between two looks at which rows still compete.
PROBED = 8
EXACT_FLOAT = 2 ** 53


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of highest inner product.

    ``vectors`` hold whole numbers (``array<long>``); ``is_query`` picks the
    queries by ``vec_id``. All rows with another id than the query's are
    candidates; with fewer than ``k`` of them, all are returned. Ties go to
    the smaller id. Null ids, null vectors and vectors with a null take no
    part; equal rows count once, while different vectors under one id are
    candidates each and share one list as queries. A shorter vector has zeros
    at its end. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = RunOutputs(spark, "top_search")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = write_and_reload(
        rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").distinct(),
        out.work("rows"))
    queries = rows.where(is_query)
    shards = -(-rows.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    draw = F.xxhash64("vec_id", "vector")

    def spread(part: DataFrame, own: str, owns: int, other: str, others: int, asks: bool) -> DataFrame:
        """Rows once per block of queries, queries once per shard of rows."""
        return (part.withColumn(own, F.pmod(draw, F.lit(owns)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("shard", "block", F.lit(asks).alias("asks"), "vec_id", "vector"))

    met = (spread(rows, "shard", shards, "block", blocks, False)
           .union(spread(queries, "block", blocks, "shard", shards, True)))
    best = met.groupBy("shard", "block").applyInArrow(
        lambda table: _search(table, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One column per vector, so that the postings of a term lie together."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((width, len(vectors)), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = vectors.flatten().to_numpy()
    return out


def _search(table: pa.Table, k: int) -> pa.Table:
    width = max(1, pa.compute.max(pa.compute.list_value_length(table["vector"])).as_py() or 0)
    asks = table["asks"]
    rows, queries = table.filter(pa.compute.invert(asks)), table.filter(asks)
    shard = Shard(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
    found = [(np.zeros(0, np.int64),) * 3]
    for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries["vector"], width).T):
        ids, scores = shard.best(query_id, query, k)
        found.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


class Shard:
    """Posting columns of some rows, with the extremes of each term."""

    def __init__(self, ids: np.ndarray, postings: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.whole = ids[order], postings[:, order]
        self.floats = self.whole.astype(np.float64)
        self.high, self.low = (pick(axis=1, initial=0) for pick in (self.whole.max, self.whole.min))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with another id, best first."""
        largest = np.maximum(self.high, -self.low).astype(float) @ np.abs(query).astype(float)
        postings = self.floats if largest < EXACT_FLOAT else self.whole  # products of floats are faster
        query = query.astype(postings.dtype)
        bounds = np.maximum(query * self.high, query * self.low)
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        rest = np.r_[np.cumsum(bounds[terms][::-1])[::-1], 0]  # rest[m]: the most that terms from m on add

        def add(begin: int, end: int, rows) -> np.ndarray:
            chosen = terms[begin:end]
            return query[chosen] @ (postings[chosen] if rows is None else postings[np.ix_(chosen, rows)])

        others = self.ids != query_id
        scores = add(0, PROBED, None)
        threshold = self._threshold(scores, others, query, postings, k)
        essential = max(PROBED, int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(terms))
        scores = scores + add(PROBED, essential, None)
        rows = np.flatnonzero(others & (scores + rest[min(essential, len(terms))] >= threshold))
        scores = scores[rows]
        for begin in range(essential, len(terms), PROBED):
            end = min(begin + PROBED, len(terms))
            scores = scores + add(begin, end, rows)
            competes = scores + rest[end] >= threshold
            rows, scores = rows[competes], scores[competes]
        order = np.lexsort((rows, -scores))[:k]
        return self.ids[rows[order]], scores[order].astype(np.int64)

    @staticmethod
    def _threshold(partial: np.ndarray, others: np.ndarray, query: np.ndarray, postings: np.ndarray, k: int) -> float:
        """The ``k``-th best full score among the rows that look best so far."""
        rows = np.flatnonzero(others)
        if len(rows) < k:
            return -np.inf
        many = min(len(rows), 4 * k)
        rows = rows[np.argpartition(-partial[rows], many - 1)[:many]]
        return np.sort(query @ postings[:, rows])[-k]
