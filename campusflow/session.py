"""Session construction and the shared locations a job may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "campusflow.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "campusflow", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, ANSI arithmetic, adaptive execution with skew-join
    splitting, and no web UI. The number of shuffle partitions stays the
    cluster's own unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their datasets.

    ``campusflow.output.dir`` when set, else a ``campusflow`` folder in the
    session's warehouse directory, which a cluster shares between executors.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/campusflow"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; snapshots never overwrite their input."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or run streams need it. Clusters set it; where it is
    unset, a folder beside the job outputs is used.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = output_root(spark) + "/checkpoints"
    return value.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers before a pandas-UDF stage runs.

    The package is zipped once per application and added with ``addPyFile``,
    which distributes it to every executor; installed copies make this a no-op
    in effect.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="campusflow-pyfiles-")
    archive = os.path.join(folder, "campusflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, names in os.walk(here):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("campusflow", os.path.relpath(full, here)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
