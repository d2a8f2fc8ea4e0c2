"""Rate limit, lockout and the security audit trail as restartable streams.

The folds are the same functions the batch jobs use, so a stream that has
seen every row and released it past the watermark gives the batch answer.
"""

from __future__ import annotations

import dataclasses
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.formats import valid_ip
from campusflow.operators.access import (LOCK_SCHEMA, MICROS, RATE_SCHEMA, limited_requests, lockout_decisions,
                                         rate_decisions, refused_logins)
from campusflow.session import checkpoint_root, output_root
from campusflow.sources.tables import arrival_path
from campusflow.streaming.keyed_fold import FoldSpec, KeyedFoldStream


def rate_spec(limit: int = 100, window_seconds: int = 60) -> FoldSpec:
    window_us = window_seconds * MICROS

    def judged(decided: DataFrame) -> DataFrame:
        """Invalid addresses are denied, whatever their own window says."""
        ok = valid_ip(F.col("ip"))
        return decided.select("id", "ip", "ts", (ok & F.col("allowed")).alias("allowed"),
                              F.when(ok, F.col("reason")).otherwise("invalid_ip").alias("reason"),
                              F.when(ok, F.col("window_start")).alias("window_start"))

    return FoldSpec(
        name="rate_limit", key="ip", columns=["id", "ip"], takes=F.lit(True), schema=RATE_SCHEMA,
        fold=lambda rows, keys, states: rate_decisions(rows, keys, limit, window_us, states),
        ends=lambda state: state[1] + window_us, result=judged)


def lockout_spec(max_attempts: int = 3, ttl_seconds: int | None = 1800) -> FoldSpec:
    ttl_us = None if ttl_seconds is None else ttl_seconds * MICROS

    def ends(state: tuple) -> int | None:
        failures, first = state
        if not failures:
            return 0
        return None if ttl_us is None else first + ttl_us

    return FoldSpec(
        name="login_lockout", key="username", columns=["id", "ip", "username", "success"],
        takes=F.coalesce((F.col("path") == "/login") & F.col("username").isNotNull() & F.col("success").isNotNull(),
                         F.lit(False)),
        schema=LOCK_SCHEMA,
        fold=lambda rows, keys, states: lockout_decisions(rows, keys, max_attempts, ttl_us, states), ends=ends)


def _stream(spark: SparkSession, job: str, specs: list[FoldSpec], root: str, source: str | None,
            lateness_seconds: int, out_dir: str | None, checkpoint_dir: str | None, finish: bool) -> KeyedFoldStream:
    """Run the folds over what has arrived: by default over the stored access log.

    Each watched folder has its own outputs and checkpoints.
    """
    own = f"{job}/{hashlib.sha256((source or root).encode()).hexdigest()[:12]}"
    stream = KeyedFoldStream(spark, specs, source or arrival_path(root, "access_log"), out_dir or f"{output_root(spark)}/streams/{own}",
                             checkpoint_dir or f"{checkpoint_root(spark)}/{own}", lateness_seconds,
                             glob="*.parquet")
    stream.run_available()
    if finish:
        stream.finish()
    return stream


def rate_limit_stream(spark: SparkSession, root: str, source: str | None = None,
                      lateness_seconds: int = 12 * 3600, limit: int = 100,
                      window_seconds: int = 60, out_dir: str | None = None,
                      checkpoint_dir: str | None = None, finish: bool = True) -> DataFrame:
    """Run the rate limit over the access log as a stream; return all decisions so far.

    ``finish`` says that the log is complete: what is still held gets decided,
    and rows that come later are late.
    """
    spec = rate_spec(limit, window_seconds)
    return _stream(spark, "rate_limit_stream", [spec], root, source, lateness_seconds, out_dir, checkpoint_dir,
                   finish).results(spec)


def login_lockout_stream(spark: SparkSession, root: str, source: str | None = None,
                         lateness_seconds: int = 12 * 3600, max_attempts: int = 3,
                         ttl_seconds: int | None = 1800, out_dir: str | None = None,
                         checkpoint_dir: str | None = None, finish: bool = True) -> DataFrame:
    """Run the account lockout over sign-in attempts as a stream; return all outcomes so far."""
    spec = lockout_spec(max_attempts, ttl_seconds)
    return _stream(spark, "login_lockout_stream", [spec], root, source, lateness_seconds, out_dir, checkpoint_dir,
                   finish).results(spec)


def security_audit_trail(spark: SparkSession, root: str, source: str | None = None,
                         lateness_seconds: int = 12 * 3600, out_dir: str | None = None,
                         checkpoint_dir: str | None = None, finish: bool = True) -> DataFrame:
    """Append audit rows for failed and locked sign-ins and rate-limited requests as they are decided."""
    rate, login = rate_spec(), lockout_spec()
    limited = dataclasses.replace(rate, name="audit_requests", result=lambda rows: limited_requests(rate.result(rows)))
    refused = dataclasses.replace(login, name="audit_logins", result=refused_logins)
    stream = _stream(spark, "security_audit_trail", [limited, refused], root, source, lateness_seconds, out_dir,
                     checkpoint_dir, finish)
    return stream.results(refused).unionByName(stream.results(limited))
