"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.store import RunOutputs, write_and_reload

#: Passes halve the longest chain at least every few steps, so this many are never needed.
MOST_PASSES = 200


def connected_components(links: DataFrame, out: RunOutputs, name: str) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; ``component`` is the smallest id reachable.

    Ids may be of any type that can be ordered. Each pass points the larger
    neighbours of a node, then its smaller ones, at the smallest id in its
    neighbourhood, so chains shorten geometrically; it is over when every id
    points at one other that points at none. Every pass is written to the
    shared folder: a lost executor costs one pass, and the plan stays short.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    for step in range(MOST_PASSES):
        edges = write_and_reload(_contract(edges), out.work(f"{name}-{step}"))
        pointing = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        passed_on = edges.select(F.col("v").alias("u")).distinct().join(pointing.select("u"), "u", "left_semi")
        if pointing.where("n > 1").select("u").union(passed_on).isEmpty():
            roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
    raise RuntimeError(f"links still change after {MOST_PASSES} passes")


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(low).distinct()


def groups_by_shared_keys(records: DataFrame, keys: str, out: RunOutputs) -> DataFrame:
    """``(id, component, size)`` of the records ``(id, <keys>)`` that share a key with another, however indirectly.

    ``keys`` is an array column. The records of a key are all linked to its
    smallest id, so a key with many records makes as many links, not pairs.
    """
    held = records.select("id", F.explode(keys).alias("key"))
    first = held.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    links = write_and_reload(held.join(first, "key").where("id <> first")
                             .select(F.col("first").alias("a"), F.col("id").alias("b")), out.work("links"))
    members = write_and_reload(connected_components(links, out, "components"), out.work("members"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("id", "component", "size")
