"""Mixing of sources to target weights, with DataFrame functions only.

Each source gets a target number of words, and each of its documents the same
expected number of copies. Whole copies are certain; what is left over is
decided by pivotal rounding: two documents trade expected words at random until
one of them is decided, and the other trades on. Every trade keeps the
source's expected words, so its total ends within one document of the target.
Small groups of documents trade first; what each leaves undecided meets again,
group by group, up a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.sources.store import RunOutputs, write_and_reload

#: Documents that trade in one group, on average.
GROUP = 128
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """``source, source_size, target, n_units`` from rows of ``source, size, n_rows``.

    Sources in code-point order, null last, take the weights in turn and share
    the total by weight. A target above ``most_copies`` times its source is cut
    to that, and the excess goes to the others by weight, until none is above.
    That is a common level of words per weight: sources whose limit lies below
    the level get their limit. The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                                      F.count(F.lit(1)).alias("n_units"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    per = per.withColumn("weight", F.get(turn, (F.row_number().over(ordered) - 1) % len(weights)))
    per = per.withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
    everyone = Window.partitionBy()
    below = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = below.rowsBetween(Window.unboundedPreceding, -1)
    later = below.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per = per.withColumn("level", (F.sum("source_size").over(everyone)
                                   - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                         / F.sum("weight").over(later))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    per = per.withColumn("common", F.max(fits).over(everyone))
    return per.select("source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"),
                      "n_units")


def copy_counts(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, n_rows, source_size, target, copies``. A
    document's size is its number of words; an empty or null text has none and
    is not taken. Rows equal in id, source and size are one unit of ``n_rows``
    rows with one decision. ``copies`` never exceeds ``most_copies``. The same
    table and seed give the same mix, in whatever order the rows arrive.
    """
    out = RunOutputs(docs.sparkSession, "source_mixing")
    sizes = write_and_reload(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                    word_count(F.col(text_col)).alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n_rows")), out.work("sizes"))
    targets = write_and_reload(source_targets(sizes, weights, most_copies), out.work("targets"))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    units = sizes.join(targets, same_source).drop(targets["source"])
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (units.withColumn("whole", F.floor(ratio)).withColumn("p", ratio - F.floor(ratio))
             .withColumn("words", (F.col("size") * F.col("n_rows")).cast("double"))
             .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source", "size"))
             .withColumn("grp", F.pmod("draw", F.ceil(F.col("n_units") / GROUP))))
    taken = _rounded(units.where("words > 0"), targets, out)
    extra = taken.select("draw", "doc_id", "size", "extra")
    rows = units.join(extra, (units["draw"] == extra["draw"]) & units["doc_id"].eqNullSafe(extra["doc_id"])
                      & (units["size"] == extra["size"]), "left").select(
        units["doc_id"], "source", units["size"], "n_rows", "source_size", "target", "whole", "extra")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    return rows.withColumn("copies", copies).drop("whole", "extra")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``copy_counts`` takes it, columns unchanged."""
    counts = (copy_counts(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
              .where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                                          F.col("size").alias("_size"), "copies")
              .withColumnRenamed("copies", "_copies"))
    match = (F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source"))
             & (word_count(F.col(text_col)) == F.col("_size")))
    return (docs.join(counts, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*docs.columns))


def _rounded(units: DataFrame, targets: DataFrame, out: RunOutputs) -> DataFrame:
    """Decide every unit's last copy: ``draw, doc_id, size, extra`` with ``extra`` 0 or 1."""
    largest = targets.agg(F.max("n_units")).first()[0] or 0
    groups = -(-largest // GROUP)
    open_units = units.select("source", "grp", _unit())
    decided, level = [], 0
    while True:
        traded = open_units.groupBy("source", "grp").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        traded = write_and_reload(traded.select("source", "grp", _trade(F.col("units"), level).alias("state")),
                                  out.work(f"level-{level}"))
        decided.append(traded.select(F.explode("state.done").alias("unit")))
        level += 1
        left = traded.select("source", F.floor(F.col("grp") / GROUP).alias("grp"), F.col("state.open").alias("unit"))
        if groups <= 1:
            break
        groups, open_units = -(-groups // GROUP), left
    final = left.select(F.col("unit").withField("p", (_uniform(F.col("unit"), level) < F.col("unit.p")).cast("double"))
                        .alias("unit"))
    for rows in decided:
        final = final.unionByName(rows)
    return final.select("unit.draw", "unit.doc_id", "unit.size", F.col("unit.p").cast("int").alias("extra"))


def _unit() -> Column:
    return F.struct("draw", "doc_id", "size", "words", "p").alias("unit")


def _uniform(unit: Column, level: int) -> Column:
    return F.pmod(F.xxhash64(unit["draw"], unit["doc_id"], F.lit(level)), F.lit(2 ** 52)) / F.lit(float(2 ** 52))


def _trade(units: Column, level: int) -> Column:
    """Fold a group: the open unit trades expected words with the next one until one of them is decided."""
    first = F.get(units, F.lit(0))
    start = F.struct(first.alias("open"), F.slice(units, 1, 0).alias("done"))

    def step(state: Column, other: Column) -> Column:
        one = state["open"]
        room, stock = (1 - one["p"]) * one["words"], one["p"] * one["words"]
        other_room, other_stock = (1 - other["p"]) * other["words"], other["p"] * other["words"]
        gain, loss = F.least(room, other_stock), F.least(stock, other_room)
        # Gaining with odds loss : gain leaves the expected words of both as they were.
        gains = _uniform(other, level) * (gain + loss) < loss
        p_one = F.when(gains, F.when(gain == room, F.lit(1.0)).otherwise(one["p"] + gain / one["words"])).otherwise(
            F.when(loss == stock, F.lit(0.0)).otherwise(one["p"] - loss / one["words"]))
        p_other = F.when(gains, F.when(gain == other_stock, F.lit(0.0)).otherwise(
            other["p"] - gain / other["words"])).otherwise(
            F.when(loss == other_room, F.lit(1.0)).otherwise(other["p"] + loss / other["words"]))
        pair = F.array(F.struct(one.withField("p", p_one).alias("a"), other.withField("p", p_other).alias("b")))

        def settle(both: Column) -> Column:
            decided = both["a"]["p"].isin(0.0, 1.0)
            return F.struct(F.when(decided, both["b"]).otherwise(both["a"]).alias("open"),
                            F.concat(state["done"], F.array(F.when(decided, both["a"]).otherwise(both["b"])))
                            .alias("done"))

        return F.get(F.transform(pair, settle), F.lit(0))

    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, step)
