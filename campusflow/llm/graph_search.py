"""Approximate search for the nearest vectors, on directed graphs with robustly pruned edges.

The vectors are dealt out over shards, and each shard links its vectors to a
graph. A new vector is searched for in the graph so far; what the search passes
and finds is proposed as neighbours. Pruning keeps the nearest proposal, drops
those that are much nearer to it than to the new vector, and goes on with the
rest, so that a few edges lead into all directions. A query follows the edges
of every shard with a beam of the best vectors so far. Equal vectors share one
node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import ship_package
from campusflow.sources.store import RunOutputs, write_and_reload

#: Distinct vectors of a shard, queries of a block, on average.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
#: Edges of a node, and vectors that a search keeps in view.
DEGREE = 32
BEAM = 64
#: A proposal goes when it is this many times nearer (by squared distance) to a kept neighbour than to the node.
RELAXED = 1.4
#: Vectors that are searched for or linked at the same time.
TOGETHER = 512


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                      vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest cosine found for each query.

    ``is_query`` picks the queries by ``vec_id``; all rows with another id are
    candidates. With no more than ``k`` of them in a shard, all are found. Equal
    scores go to the smaller id. Null ids and vectors that are null, zero or
    hold null or non-finite components take no part; a shorter vector has zeros
    at its end. Repeated rows count once, and an id with several vectors by its
    best pair. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = RunOutputs(spark, "graph_search")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    alike = Window.partitionBy("vector").orderBy("vec_id")
    nodes = write_and_reload(  # of equal vectors, no query can return more than the first k and itself
        rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), out.work("nodes"))
    n_shards = -(-nodes.count() // SHARD_ROWS) or 1
    graphs = write_and_reload(
        nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards)).cast("int"))
        .groupBy("shard").applyInArrow(_linked, "shard int, node int, ids array<long>, vector array<double>, edges array<int>"),
        out.work("graphs"))

    queries = write_and_reload(rows.where(is_query), out.work("queries"))
    n_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))))
    searched = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    found = searched.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda graph, some: _found(graph, some, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, scaled by a power of two so that squares neither overflow nor vanish."""
    sizes = pa.compute.list_value_length(column).to_numpy().astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        pa.compute.list_flatten(column).to_numpy())
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, initial=0, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _width(*columns: pa.ChunkedArray) -> int:
    return max(pa.compute.max(pa.compute.list_value_length(column)).as_py() or 0 for column in columns)


def _linked(table: pa.Table) -> pa.Table:
    """The vectors of one shard with their edges."""
    first = pa.compute.list_element(table["ids"], 0)
    table = table.take(pa.compute.sort_indices(first))
    graph = Graph(_unit(_matrix(table["vector"], _width(table["vector"]))))
    graph.link_all()
    flat = graph.edges[graph.edges >= 0]
    ends = np.r_[0, np.cumsum((graph.edges >= 0).sum(axis=1))]
    return pa.table({"shard": table["shard"], "node": np.arange(len(table), dtype=np.int32), "ids": table["ids"],
                     "vector": table["vector"], "edges": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})


def _found(table: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of one shard for each query of one block, with all ids that share them."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(table) or not len(queries):
        return schema.empty_table()
    table = table.sort_by("node")
    width = _width(table["vector"], queries["vector"])
    exact, asked = _matrix(table["vector"], width), _matrix(queries["vector"], width)
    edges = np.full((len(table), DEGREE), -1, np.int32)
    sizes = pa.compute.list_value_length(table["edges"]).to_numpy()
    edges[np.arange(DEGREE) < sizes[:, None]] = pa.compute.list_flatten(table["edges"]).to_numpy()
    near, _ = Graph(_unit(exact), edges).search(_unit(asked))

    lengths = np.linalg.norm(exact, axis=1)
    scores = np.einsum("qbd,qd->qb", exact[near], asked) / (lengths[near] * np.linalg.norm(asked, axis=1)[:, None])
    scores[near < 0] = -np.inf
    order = np.lexsort((near, -scores))[:, :k + 1]  # nodes are numbered by their smallest id
    near, scores = (np.take_along_axis(part, order, 1).ravel() for part in (near, scores))
    query = np.repeat(queries["vec_id"].to_numpy(), order.shape[1])[near >= 0]
    ids = table["ids"].take(pa.array(near[near >= 0]))
    copies = pa.compute.list_value_length(ids).to_numpy()
    return pa.table([np.repeat(query, copies), pa.compute.list_flatten(ids), np.repeat(scores[near >= 0], copies)],
                    schema=schema)


class Graph:
    """Unit vectors with up to ``DEGREE`` edges each; -1 stands for no edge."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors
        self.edges = np.full((len(vectors), DEGREE), -1, np.int32) if edges is None else edges
        centre = vectors.mean(axis=0)
        self.entry = int(np.argmax(vectors @ centre)) if len(vectors) else 0

    def link_all(self) -> None:
        """Add all vectors in random order, in steps that grow with the graph."""
        order = np.random.default_rng(len(self.vectors)).permutation(len(self.vectors))
        order = np.r_[self.entry, order[order != self.entry]]
        done = 1
        while done < len(order):
            some = order[done:done + min(done, TOGETHER)]
            near, passed = self.search(self.vectors[some])
            self.edges[some] = self._pruned(some, np.concatenate([near, passed], axis=1))
            self._link_back(some)
            done += len(some)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Nodes nearest to each query as far as a beam search finds them, and all nodes it passed."""
        parts = [self._search(queries[i:i + TOGETHER], beam) for i in range(0, len(queries), TOGETHER)]
        width = max(passed.shape[1] for _, passed in parts)
        return (np.concatenate([near for near, _ in parts]),
                np.concatenate([np.pad(passed, ((0, 0), (0, width - passed.shape[1])), constant_values=-1)
                                for _, passed in parts]))

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        near = np.full((len(queries), beam), -1, np.int32)
        far = np.full((len(queries), beam), np.inf, np.float32)
        near[:, 0], far[:, 0] = self.entry, 2 - 2 * queries @ self.vectors[self.entry]
        fresh = near >= 0
        passed = []
        while fresh.any():
            rows = np.flatnonzero(fresh.any(axis=1))
            at = np.where(fresh[rows], far[rows], np.inf).argmin(axis=1)
            node = near[rows, at]
            fresh[rows, at] = False
            passed.append(np.full(len(queries), -1, np.int32))
            passed[-1][rows] = node
            others = self.edges[node]
            away = 2 - 2 * np.einsum("red,rd->re", self.vectors[others], queries[rows])
            away[(others < 0) | (others[:, :, None] == near[rows][:, None, :]).any(axis=2)] = np.inf
            away[away >= far[rows].max(axis=1, keepdims=True)] = np.inf  # no place in the beam, now or later
            both = [np.concatenate(pair, axis=1) for pair in
                    ((near[rows], np.where(away < np.inf, others, -1)), (far[rows], away),
                     (fresh[rows], away < np.inf))]
            keep = np.argpartition(both[1], beam - 1, axis=1)[:, :beam]
            near[rows], far[rows], fresh[rows] = (np.take_along_axis(part, keep, 1) for part in both)
        return near, np.stack(passed, axis=1)

    def _pruned(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Of the nodes ``proposed`` for each node, up to ``DEGREE`` that lie in different directions."""
        away = 2 - 2 * np.einsum("ncd,nd->nc", self.vectors[proposed], self.vectors[nodes])
        away[(proposed < 0) | (proposed == nodes[:, None])] = np.inf
        order = np.argsort(away, axis=1)
        proposed, away = np.take_along_axis(proposed, order, 1), np.take_along_axis(away, order, 1)
        points = self.vectors[proposed]
        between = 2 - 2 * points @ points.transpose(0, 2, 1)
        between[proposed[:, :, None] == proposed[:, None, :]] = -1  # the same node twice
        open_ = away < np.inf
        kept, count = np.full((len(nodes), DEGREE), -1, np.int32), np.zeros(len(nodes), np.int64)
        for place in range(proposed.shape[1]):
            rows = np.flatnonzero(open_[:, place] & (count < DEGREE))
            kept[rows, count[rows]] = proposed[rows, place]
            count[rows] += 1
            open_[rows] &= RELAXED * between[rows, place] > away[rows]
        return kept

    def _link_back(self, nodes: np.ndarray) -> None:
        """Add an edge back from each neighbour; full nodes are pruned again."""
        row, place = np.nonzero(self.edges[nodes] >= 0)
        targets, sources = self.edges[nodes][row, place], nodes[row]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        number = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for turn in range(int(number.max(initial=-1)) // DEGREE + 1):  # so many new edges of a node at a time
            now = number // DEGREE == turn
            some, at = np.unique(targets[now], return_inverse=True)
            wider = np.concatenate([self.edges[some], np.full((len(some), DEGREE), -1, np.int32)], axis=1)
            wider[at, DEGREE + number[now] % DEGREE] = sources[now]
            full = (wider >= 0).sum(axis=1) > DEGREE
            loose = np.take_along_axis(wider[~full], np.argsort(wider[~full] < 0, axis=1, kind="stable"), 1)
            self.edges[some[~full]] = loose[:, :DEGREE]
            for part in np.array_split(np.flatnonzero(full), full.sum() // TOGETHER + 1):
                self.edges[some[part]] = self._pruned(some[part], wider[part])
