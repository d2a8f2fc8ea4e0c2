"""Ordering helpers for request batches that arrive with a sequence number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def rank_in_sequence(df: DataFrame, seq: str = "seq", name: str = "rank",
                     width: int = BUCKET_WIDTH) -> DataFrame:
    """Add the 1-based rank of each row by ``seq`` (distinct values) across the whole frame.

    A global ``row_number`` would pull every row into one task. Instead rows
    are grouped into buckets of ``width`` consecutive sequence numbers; each
    bucket is ranked on its own (at most ``width`` rows per group), and a
    running total over the small per-bucket count table supplies the offset
    of each bucket.
    """
    with_bucket = df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(width)))
    return rank_in_groups(with_bucket, "_bucket", seq, name).drop("_bucket")


def rank_in_groups(df: DataFrame, group: str, seq: str, name: str = "rank") -> DataFrame:
    """Add the 1-based rank of each row by ``group``, then by ``seq`` within it, across the whole frame.

    Groups are ranked on their own; only the table of group sizes is read in order.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group).orderBy(seq)
    return (df.join(offsets, group)
            .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("bigint"))
            .drop("_offset"))


def latest_by(df: DataFrame, key: str, order: str, value_cols: list[str],
              keep: Column | None = None) -> DataFrame:
    """Per ``key``, the values of the row with the largest ``order`` among rows passing ``keep``."""
    rows = df if keep is None else df.where(keep)
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col(order)).alias("_latest")
    ).select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


DAY_MICROS = 86_400_000_000


def rank_within_key(df: DataFrame, key: str, ts: str, tie: str, descending: bool = False,
                    name: str = "rank", total: str | None = None,
                    bucket_micros: int = DAY_MICROS, dtype: str = "int") -> DataFrame:
    """1-based rank per ``key`` by ``ts`` (ascending or descending, nulls last), ties by ``tie``.

    A key's rows are ranked per calendar-day bucket, and each bucket is
    offset by the rows of the key's earlier buckets, taken from a running sum
    over the per-(key, bucket) counts. A key with a huge share of rows is thus
    spread over its days instead of one task. ``total`` adds the key's row count.
    """
    from campusflow.functions.dates import epoch_micros

    last = F.lit(-(2 ** 62) if descending else 2 ** 62)
    bucket = F.coalesce(F.floor(epoch_micros(F.col(ts)) / F.lit(bucket_micros)), last)
    order_ts = F.col(ts).desc_nulls_last() if descending else F.col(ts).asc_nulls_last()
    b = df.withColumn("_b", bucket)
    local = F.row_number().over(Window.partitionBy(key, "_b").orderBy(order_ts, F.col(tie).asc()))
    counts = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    order_b = F.col("_b").desc() if descending else F.col("_b").asc()
    before = Window.partitionBy(key).orderBy(order_b).rowsBetween(Window.unboundedPreceding, -1)
    summary = counts.select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    ranked = (b.withColumn("_local", local).join(summary, [key, "_b"])
              .withColumn(name, (F.col("_offset") + F.col("_local")).cast(dtype)))
    if total:
        ranked = ranked.withColumn(total, F.col("_total"))
    return ranked.drop("_b", "_local", "_offset", "_total")
