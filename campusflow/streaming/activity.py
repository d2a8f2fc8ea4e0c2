"""Live activity per hour: sign-ups, review decisions, page requests and failed sign-ins.

The three sources are read as one stream. The engine's state notes each row as
one bit: 64 consecutive arrival numbers of an hour make a word, in which the
bit of a row is set however often it is delivered. So rows count once and in
their own hour, however late they come, with about a byte of state for each.

After every batch the words that changed are stored with their bit counts. A
count only ever grows, so the largest one stored for a word is the current one:
batches that run again after a restart change nothing.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import EPOCH, epoch_micros, ts_lit
from campusflow.session import checkpoint_root, output_root
from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.tables import arrival_path

HOUR_MICROS = 3_600_000_000
WORD = 64


#: Per source table: arrival number, time, and what its rows count for.
SOURCES = {
    "registrations": ("seq", "submitted_at", {"sign_ups": "true"}),
    "review_decisions": ("seq", "decided_at", {"verified": "status = 'verified'", "rejected": "status = 'rejected'"}),
    "access_log": ("id", "ts", {"requests": "true", "failed_logins": "path = '/login' AND NOT success"}),
}
COUNTS = [name for _, _, counts in SOURCES.values() for name in counts]
STORED = "source string, hour long, word long, " + ", ".join(f"{name} int" for name in COUNTS)


def _marks(rows: DataFrame, source: str) -> DataFrame:
    """``source, hour, word`` of each row, and its bit in the counts that it takes part in."""
    number, at, counts = SOURCES[source]
    bit = F.expr(f"shiftleft(1L, int(pmod({number}, {WORD})))")
    return rows.where(F.col(number).isNotNull() & F.col(at).isNotNull()).select(
        F.lit(source).alias("source"), F.floor(epoch_micros(F.col(at)) / F.lit(HOUR_MICROS)).alias("hour"),
        F.floor(F.col(number) / F.lit(WORD)).alias("word"),
        *[F.when(F.expr(counts.get(name, "false")), bit).otherwise(F.lit(0).cast("long")).alias(name) for name in COUNTS])


def current_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per hour as of the last batch; may be read while the stream runs."""
    words = spark.read.schema(STORED).parquet(f"{out_dir}/batch=*")
    latest = words.groupBy("source", "hour", "word").agg(*[F.max(name).alias(name) for name in COUNTS])
    hours = latest.groupBy("hour").agg(*[F.sum(name).alias(name) for name in COUNTS])
    return hours.where(reduce(Column.__or__, [F.col(name) > 0 for name in COUNTS])).select(
        F.timestamp_add("HOUR", F.col("hour"), ts_lit(EPOCH)).alias("hour"), *COUNTS)


def live_activity(spark: SparkSession, root: str, folders: dict[str, str] | None = None, out_dir: str | None = None,
                  checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived since the last call and return the counts per hour.

    ``folders`` names the folder that the files of a table arrive in; by
    default each table is its stored file or folder under ``root``. Rows without a time
    or an arrival number are left out. A call goes on where the one before
    stopped, also after a failure.
    """
    folders = folders or {}
    own = "live_activity/" + hashlib.sha256(repr((root, sorted(folders.items()))).encode()).hexdigest()[:12]
    out = (out_dir or f"{output_root(spark)}/streams/{own}").rstrip("/")

    def arriving(source: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[source])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folders.get(source) or arrival_path(root, source))

    def store(changed: DataFrame, number: int) -> None:
        changed.select("source", "hour", "word", *[F.bit_count(name).alias(name) for name in COUNTS]).write.mode(
            "overwrite").parquet(f"{out}/batch={number}")

    spark.createDataFrame([], STORED).write.mode("overwrite").parquet(f"{out}/batch=-1")  # there before any file arrives
    marks = reduce(DataFrame.unionByName, [_marks(arriving(source), source) for source in SOURCES])
    words = marks.groupBy("source", "hour", "word").agg(*[F.bit_or(name).alias(name) for name in COUNTS])
    (words.writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", checkpoint_dir or f"{checkpoint_root(spark)}/{own}")
     .trigger(availableNow=True).start().awaitTermination())
    return current_activity(spark, out)


LIVE_ACTIVITY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (seq) submitted_at AS ts, 'sign_up' AS what FROM registrations
  UNION ALL SELECT ts, status FROM (SELECT DISTINCT ON (seq) decided_at AS ts, status FROM review_decisions)
  UNION ALL SELECT ts, CASE WHEN path = '/login' AND NOT success THEN 'failed' ELSE 'request' END
  FROM (SELECT DISTINCT ON (id) ts AS ts, path, success FROM access_log)),
h AS (
  SELECT date_trunc('hour', ts) AS hour, count(*) FILTER (what = 'sign_up') AS sign_ups,
         count(*) FILTER (what = 'verified') AS verified, count(*) FILTER (what = 'rejected') AS rejected,
         count(*) FILTER (what IN ('request', 'failed')) AS requests, count(*) FILTER (what = 'failed') AS failed_logins
  FROM r GROUP BY 1)
SELECT * FROM h WHERE sign_ups + verified + rejected + requests > 0
"""
