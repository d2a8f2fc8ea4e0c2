"""Support questions of like wording that the FAQ has no answer for."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.components import connected_components
from campusflow.operators.helpdesk import query_tokens
from campusflow.sources.store import RunOutputs, write_and_reload

#: Sets that differ in no more terms than this have signatures of two parts each, larger ones of one.
MOST_IN_PAIRS = 6


def unanswered_groups(tickets: DataFrame, matches: DataFrame, min_share: float, out: RunOutputs) -> DataFrame:
    """Groups of two or more tickets that need a human and ask alike, with how many students asked.

    Two tickets are alike if the terms that both have are at least ``min_share``
    of those that either has; a group holds all tickets linked this way,
    directly or through others. Tickets of the same terms are compared once.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    terms = query_tokens(tickets).select("id", F.array_sort(F.array_distinct("tokens")).alias("terms")).where("size(terms) > 0")
    asked = write_and_reload(terms.join(matches.where("needs_human").select("id"), "id", "left_semi"), out.work("asked"))
    sets = write_and_reload(asked.groupBy("terms").agg(F.min("id").alias("set_id")), out.work("sets"))
    links = write_and_reload(similar_sets(sets, min_share), out.work("links"))
    labels = connected_components(links, out, "groups").withColumnRenamed("id", "set_id")
    members = asked.join(sets.hint("merge"), "terms").join(labels, "set_id", "left").select(
        "id", F.coalesce("component", "set_id").alias("group_id"))
    groups = members.join(tickets.select("id", "student_id", "created_at").hint("merge"), "id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("student_id").alias("students"),
        F.min("created_at").alias("first_asked"), F.max("created_at").alias("last_asked")).where("tickets > 1")
    questions = tickets.select(F.col("id").alias("group_id"), F.col("description").alias("question"))
    return groups.join(questions, "group_id").select("group_id", "question", "tickets", "students", "first_asked", "last_asked")


def similar_sets(sets: DataFrame, min_share: float) -> DataFrame:
    """Pairs ``a, b`` of ``sets (set_id, terms)`` that share at least ``min_share`` of their terms.

    Alike sets differ in few terms. If all terms are dealt into some parts more
    than that, one or two parts must be the same in both sets. So only sets
    that agree in such parts are compared, however common their terms are. Most
    of these are told apart by 64 bits each, before any pair is kept.

    A few megabytes of stored sets have many times as much in signatures, so
    every join here is merged and none sends a side through the driver.
    """
    share = Fraction(str(min_share))  # whole numbers decide whether a share is reached exactly
    part, whole = share.numerator, share.denominator
    size = F.size("terms")
    step = _step(size)
    largest = F.floor(size * whole / part).cast("int")
    bounds = F.sequence(_bound(size), _bound(largest), step)  # of the larger sets that may be alike
    smaller = _signed(sets.select("set_id", "terms", F.explode(bounds).alias("bound")), part, whole).hint("merge")
    larger = _signed(sets.select("set_id", "terms", _bound(size).alias("bound")), part, whole)
    less = larger.select("bound", "signature", F.col("set_id").alias("a"), F.col("size").alias("a_size"),
                         F.col("sketch").alias("a_sketch"))
    apart = F.bit_count(F.col("sketch").bitwiseXOR(F.col("a_sketch"))).cast("long")  # never more than the terms that differ
    pairs = (less.join(smaller, ["bound", "signature"])
             .where((F.col("size") < F.col("a_size")) | ((F.col("size") == F.col("a_size")) & (F.col("set_id") < F.col("a"))))
             .where(apart * (whole + part) <= (F.col("size") + F.col("a_size")) * (whole - part))
             .select("a", F.col("set_id").alias("b")).distinct())
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("terms").alias("x")).hint("merge"), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("terms").alias("y")).hint("merge"), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(whole * shared >= part * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _step(size: Column) -> Column:
    """Distance between the bounds that sizes like ``size`` are rounded up to: an eighth to a quarter of it."""
    return F.greatest(F.lit(1), F.pow(F.lit(2), F.length(F.bin(size)) - 3)).cast("int")


def _bound(size: Column) -> Column:
    return (F.ceil(size / _step(size)) * _step(size)).cast("int")


def _signed(sets: DataFrame, part: int, whole: int) -> DataFrame:
    """``set_id, size, sketch, bound, signature``: alike sets of at most ``bound`` terms have a signature in common.

    A bit of ``sketch`` tells whether the number of terms that fall on it is odd.
    """
    differ = F.floor(2 * F.col("bound") * (whole - part) / (whole + part)).cast("int")
    few = F.col("differ") <= MOST_IN_PAIRS
    hashes = F.transform("terms", lambda term: F.xxhash64(term))
    dealt = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64(
        i, F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == i)))
    pairs = F.flatten(F.transform("dealt", lambda x, i: F.transform(
        F.slice("dealt", i + 2, F.col("parts")), lambda y: F.xxhash64(x, y))))
    sketch = F.aggregate("hashes", F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))
    return (sets.withColumn("differ", differ).withColumn("parts", F.col("differ") + F.when(few, 2).otherwise(1))
            .withColumn("hashes", hashes).withColumn("dealt", dealt)
            .select("set_id", F.size("terms").alias("size"), sketch.alias("sketch"), "bound",
                    F.explode(F.when(few, pairs).otherwise(F.col("dealt"))).alias("signature")))
