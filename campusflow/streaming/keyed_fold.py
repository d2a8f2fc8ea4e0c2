"""Event-time ordered keyed folds over a log that arrives as files.

Two streaming queries, each with its own checkpoint:

1. *Arrivals* marks late rows. A row is late when its time is more than the
   allowed lateness behind the largest time before it in arrival (id) order.
   Late rows go to a side output, the others to the table of on-time rows.
2. *Decisions* reads the on-time rows with a watermark. A stateful operator
   holds the rows of each key until the watermark has passed them, so that no
   earlier row can still come, folds them in order of time and id, and drops a
   key's state once it says nothing about later rows.

State, watermark and the files of the result belong to the engine, which makes
a restart neither lose nor repeat a decision and never rewrite a file.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.dates import epoch_micros
from campusflow.session import ship_package
from campusflow.sources.schemas import SCHEMAS

MICROS = 1_000_000
ID_BUCKET = 1 << 16
#: Keys share this many state entries, as one call per key would cost more than its rows.
STATE_GROUPS = 2048
#: Time of the row that closes a log: the start of the year 2200.
CLOSED = 7_258_118_400 * MICROS


@dataclass
class FoldSpec:
    """A keyed fold over log rows."""

    name: str
    key: str
    columns: list[str]                        # columns that the fold reads, besides the time
    takes: Column                             # which rows take part
    schema: T.StructType                      # of what the fold decides
    fold: Callable[[pd.DataFrame, list, dict], tuple[pd.DataFrame, dict]]  # rows, keys, states
    ends: Callable[[tuple], int | None]       # when a state stops to matter (microseconds), if ever
    result: Callable[[DataFrame], DataFrame] = lambda decided: decided


def with_prior_max(df: DataFrame, carried_max) -> DataFrame:
    """Add ``prior_max``: the largest ``t`` of rows with a smaller id, or carried from before.

    Runs per bucket of ids, plus a running max over the small per-bucket
    table, so no single task holds the whole batch.
    """
    b = df.withColumn("_b", F.floor(F.col("id") / F.lit(ID_BUCKET)))
    in_bucket = Window.partitionBy("_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.max("t").over(in_bucket))
    per_bucket = b.groupBy("_b").agg(F.max("t").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(before).alias("_carry"))
    start = F.lit(carried_max).cast("bigint")
    return (b.join(carry, "_b")
            .withColumn("prior_max", F.greatest("_local", "_carry", start))
            .drop("_b", "_local", "_carry"))


def _stateful(spec: FoldSpec):
    """The stateful operator's function for one group of keys."""
    columns, fold, state_end = ["who", "t", *spec.columns], spec.fold, spec.ends

    def run(_, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else {"rows": {c: [] for c in columns}, "keys": []}
        watermark = state.getCurrentWatermarkMs() * 1000
        for frame in frames:
            # An on-time row is never behind the watermark; one that is was delivered again.
            fresh = frame[(frame["t"] >= watermark) & (frame["t"] < CLOSED)]
            for c in columns:
                held["rows"][c] += fresh[c].tolist()
        known = {key: tuple(values) for key, *values in held["keys"]}
        rows = pd.DataFrame(held["rows"]).drop_duplicates("id").sort_values(["who", "t", "id"])
        ready = rows[rows["t"] < watermark]
        if len(ready):
            ready = ready.assign(ts=pd.to_datetime(ready["t"], unit="us"))
            decided, final = fold(ready, ready["who"].tolist(), known)
            known.update(final)
            yield decided
        waiting = rows[rows["t"] >= watermark]
        ends = {key: state_end(values) for key, values in known.items()}
        known = {key: values for key, values in known.items() if ends[key] is None or ends[key] > watermark}
        if not len(waiting) and not known:
            if state.exists:
                state.remove()
            return
        state.update((json.dumps({"rows": {c: waiting[c].tolist() for c in columns},
                                  "keys": [[key, *values] for key, values in known.items()]}),))
        times = [*waiting["t"].tolist(), *(ends[key] for key in known if ends[key] is not None)]
        if times:
            state.setTimeoutTimestamp(min(times) // 1000 + 1)

    return run


class KeyedFoldStream:
    """Run folds over Parquet log files arriving in ``source``.

    A group of keys keeps its on-time rows of the allowed lateness in one state
    entry, so that entry grows with the traffic of its busiest key in that time.
    """

    def __init__(self, spark: SparkSession, specs: list[FoldSpec], source: str, out_dir: str,
                 checkpoint_dir: str, lateness_seconds: int = 12 * 3600,
                 max_files_per_trigger: int | None = None, glob: str | None = None):
        self.spark, self.specs, self.source = spark, specs, source
        self.out, self.ckpt = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
        self.lateness = lateness_seconds
        self.max_files, self.glob = max_files_per_trigger, glob
        names = {"id"}.union(*(spec.columns for spec in specs), *({spec.key} for spec in specs), {"path"})
        fields = [f for f in SCHEMAS["access_log"].fields if f.name in names]
        self.row_schema = T.StructType([*fields, T.StructField("t", T.LongType())])
        ship_package(spark)

    def run_available(self) -> None:
        """Process every file now in the source, then stop (restartable)."""
        reader = self.spark.readStream.schema(SCHEMAS["access_log"])
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        (reader.parquet(self.source).writeStream.foreachBatch(self._arrive)
         .option("checkpointLocation", f"{self.ckpt}/stream")
         .trigger(availableNow=True).start().awaitTermination())
        self._decide()

    def finish(self) -> None:
        """Close the log: everything still held is decided, and rows that come later are late."""
        if self._largest_time() != CLOSED:
            end = [tuple({"id": 0, "t": CLOSED}.get(name) for name in self.row_schema.names)]
            self.spark.createDataFrame(end, self.row_schema).write.mode("overwrite").parquet(
                f"{self.out}/on_time/batch=-1")
            self._note_largest(-1, CLOSED)
        self._decide()

    def results(self, spec: FoldSpec) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/{spec.name}")

    def late_rows(self) -> DataFrame:
        return self.spark.read.schema(self.row_schema).parquet(f"{self.out}/late").drop("batch", "t")

    def _largest_time(self, before: int | None = None) -> int | None:
        """Largest time of the batches before one, from a table with a row per batch."""
        self._make(f"{self.ckpt}/largest")
        noted = self.spark.read.schema("batch long, t long").parquet(f"{self.ckpt}/largest/*") if self._filled(
            f"{self.ckpt}/largest") else self.spark.createDataFrame([], "batch long, t long")
        return (noted if before is None else noted.where(F.col("batch") < before)).agg(F.max("t")).first()[0]

    def _note_largest(self, batch: int, t: int | None) -> None:
        self.spark.createDataFrame([(batch, t)], "batch long, t long").write.mode("overwrite").parquet(
            f"{self.ckpt}/largest/{batch}")

    def _path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _make(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def _filled(self, path: str) -> bool:
        p, fs = self._path(path)
        return len(fs.listStatus(p)) > 0

    def _arrive(self, batch: DataFrame, number: int) -> None:
        """Sort one batch into late and on-time rows; a batch that is run again replaces its own files."""
        rows = batch.dropDuplicates(["id"]).withColumn("t", epoch_micros(F.col("ts"))).select(self.row_schema.names)
        marked = with_prior_max(rows, self._largest_time(number)).withColumn(
            "late", F.coalesce(F.col("prior_max") - F.col("t") > self.lateness * MICROS, F.lit(False)))
        work = f"{self.ckpt}/marked/{number}"
        marked.drop("prior_max").write.mode("overwrite").parquet(work)
        marked = self.spark.read.parquet(work)
        for name, part in (("late", marked.where("late")), ("on_time", marked.where("not late"))):
            part.select(self.row_schema.names).write.mode("overwrite").parquet(f"{self.out}/{name}/batch={number}")
        self._note_largest(number, marked.agg(F.max("t")).first()[0])

    def _decide(self) -> None:
        self._make(f"{self.out}/on_time")
        for spec in self.specs:
            # A second more, since the engine drops rows that are exactly at the watermark.
            rows = (self.spark.readStream.schema(self.row_schema).parquet(f"{self.out}/on_time")
                    .withColumn("at", F.timestamp_micros("t")).withWatermark("at", f"{self.lateness + 1} seconds")
                    .where(spec.takes | (F.col("t") == CLOSED))
                    .withColumn("who", F.coalesce(spec.key, F.lit(""))))
            decided = (rows.select(F.pmod(F.xxhash64("who"), F.lit(STATE_GROUPS)).alias("grp"), "at", "who", "t",
                                   *spec.columns)
                       .groupBy("grp").applyInPandasWithState(_stateful(spec), spec.schema, "held string", "append",
                                                              "EventTimeTimeout"))
            (spec.result(decided).writeStream.format("parquet").outputMode("append")
             .option("path", f"{self.out}/{spec.name}").option("checkpointLocation", f"{self.ckpt}/{spec.name}")
             .trigger(availableNow=True).start().awaitTermination())
