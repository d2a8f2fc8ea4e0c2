"""Writing datasets and reading them back.

Jobs that must leave a dataset behind write it once and return a scan of
what was written, so the caller's result is the stored data itself and the
plan above it runs only once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from campusflow.session import checkpoint_root, output_root


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, codec: str | None = None) -> None:
    writer = df.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite", codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of it with the same schema."""
    schema = df.schema
    write_parquet(df, path, mode, codec=codec)
    return df.sparkSession.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line; values holding commas, quotes or newlines are
    double-quoted with inner quotes doubled, and text stays UTF-8."""
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; null fields are left out of each object."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)


class RunOutputs:
    """Where one run of a job writes.

    Append-only tables (outbox, audit log, quarantine) get a new
    ``batch=<run>`` folder per run, so the table is the union of its batches
    and a rerun never rewrites earlier rows. Snapshots of changed tables go
    to a new ``run=<run>`` folder, never over the snapshot that was read.
    """

    def __init__(self, spark, job: str, out_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.run_id = uuid.uuid4().hex[:12]
        self.root = (out_dir or output_root(spark)).rstrip("/")

    def batch(self, table: str) -> str:
        return f"{self.root}/{table}/batch={self.run_id}"

    def snapshot(self, table: str) -> str:
        return f"{self.root}/snapshots/{table}/run={self.run_id}"

    def quarantine(self) -> str:
        return f"{self.root}/quarantine/{self.job}/batch={self.run_id}"

    def work(self, name: str) -> str:
        """Intermediate table that cuts a plan's lineage, in the shared checkpoint folder."""
        return f"{checkpoint_root(self.spark)}/work/{self.job}/run={self.run_id}/{name}"
