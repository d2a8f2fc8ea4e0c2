"""Access-log controls: address validity, anchored-window rate limit, account lockout.

Both controls are sequential folds per key (client address or username) in
``(ts, id)`` order. A key's history is cut into blocks of an hour, and an hour
with very many rows into blocks of a bounded number of rows. A summary of each
block says how it changes any state, so the state at the start of every block is
known before the blocks are folded, each on its own. Even a key that holds a
large share of all rows is never sorted or folded in a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.dates import epoch_micros
from campusflow.functions.formats import ip_version, valid_ip
from campusflow.session import ship_package

MICROS = 1_000_000
BUCKET_SECONDS = 3600


def ip_validity(log: DataFrame) -> DataFrame:
    """Each distinct address (null included): valid, IP version and row count as stored."""
    return (log.groupBy("ip").agg(F.count(F.lit(1)).alias("count"))
            .select("ip", valid_ip(F.col("ip")).alias("valid"), ip_version(F.col("ip"))
                    .alias("version"), "count"))


def session_bucket(gap_seconds: int, bucket_seconds: int | None = None) -> Column:
    """Time bucket of a row by its ``t``: 48 gaps wide, so that few sessions reach into a second one."""
    return F.floor(F.col("t") / F.lit((bucket_seconds or 48 * gap_seconds) * MICROS))


def sessionize(rows: DataFrame, key: str | list[str], gap_seconds: int,
               bucket_seconds: int | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``session`` (epoch micros of the session's first row) per ``key``, whose columns hold no null.

    A row starts a session when it is the key's first row or comes at least
    ``gap_seconds`` after the previous row (by ``t``, then ``id``). Windows
    run per (key, time bucket). Only rows at a bucket's very start can go on
    with an earlier session; they learn it from a summary of the buckets that
    have rows within a gap of their edges. Rows that were dealt by key and
    ``session_bucket`` name that column in ``bucket`` and are not moved again.
    """
    gap = F.lit(gap_seconds * MICROS)
    width = F.lit((bucket_seconds or 48 * gap_seconds) * MICROS)
    at = bucket or "_b"
    keys = [key] if isinstance(key, str) else key
    b = rows if bucket else rows.withColumn(at, session_bucket(gap_seconds, bucket_seconds))
    in_bucket = Window.partitionBy(*keys, at).orderBy("t", "id")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_prev", F.lag("t").over(in_bucket)).withColumn("_first", F.first("t").over(upto))
    b = b.withColumn("_local", F.max(F.when(F.col("t") - F.col("_prev") >= gap, F.col("t"))).over(upto))

    early = F.col("_first") < F.col(at) * width + gap
    late = F.col("_last") >= (F.col(at) + 1) * width - gap
    edges = b.groupBy(*keys, at).agg(F.min("t").alias("_first"), F.max("t").alias("_last"),
                                     F.max("_local").alias("_start")).where(early | late)
    per_key = Window.partitionBy(*keys).orderBy(at)
    before = F.lag("_last").over(per_key)
    edges = edges.withColumn("_opens", F.when(before.isNull() | (F.col("_first") - before >= gap), F.col("_first")))
    running = F.max(F.coalesce("_start", "_opens")).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    entered = (edges.withColumn("_entered", F.coalesce("_opens", running)).where(early)
               .select(*keys, at, "_entered"))
    return (b.join(entered, [*keys, at], "left")
            .withColumn("session", F.coalesce("_local", "_entered", "_first"))
            .drop("_b", "_prev", "_first", "_local", "_entered"))


RATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("allowed", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("window_start", T.TimestampNTZType())])

LOCK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType())])


def rate_fold(keys: list, t: list, limit: int, window_us: int, init: dict | None = None):
    """Anchored-window limit over rows sorted by (key, t, id).

    A window opens at a request when its key has none open or the open one
    has expired; inside it the first ``limit`` requests pass. Denials never
    extend or reset the window. ``init`` maps a key to its (count, window
    start) before these rows. Returns (allowed, window starts, final states).
    """
    init = init or {}
    final: dict = {}
    allowed = [False] * len(t)
    starts = [0] * len(t)
    current = object()
    count, ws = 0, None
    for i, (k, ti) in enumerate(zip(keys, t)):
        if k != current:
            current = k
            count, ws = init.get(k, (0, None))
        if ws is None or ti >= ws + window_us:
            ws, count = ti, 1
            allowed[i] = True
        elif count < limit:
            count += 1
            allowed[i] = True
        starts[i] = ws
        final[k] = (count, ws)
    return allowed, starts, final


def rate_decisions(rows: pd.DataFrame, keys: list, limit: int, window_us: int,
                   init: dict | None = None):
    """Decision frame for sorted requests (id, ip, ts, t); returns (decisions, final states)."""
    t = rows["t"].tolist()
    allowed, starts, final = rate_fold(keys, t, limit, window_us, init)
    allowed = np.asarray(allowed, dtype=bool)
    ts = pd.to_datetime(rows["ts"])
    shift = np.asarray(starts, dtype=np.int64) - np.asarray(t, dtype=np.int64)
    out = pd.DataFrame({
        "id": rows["id"].to_numpy(), "ip": rows["ip"].to_numpy(), "ts": ts.to_numpy(),
        "allowed": allowed, "reason": np.where(allowed, None, "rate_limited"),
        "window_start": (ts + pd.to_timedelta(shift, unit="us")).to_numpy()})
    return out, final


def lockout_fold(keys: list, t: list, success: list, max_attempts: int, ttl_us: int | None,
                 init: dict | None = None):
    """Lockout over attempts sorted by (key, t, id); ``init`` maps a key to (failures, first).

    Before each attempt an expired count (ttl passed since the first failure)
    resets. A key at ``max_attempts`` failures is locked and the attempt
    changes nothing; a success resets; a failure counts. Returns (outcomes,
    final states).
    """
    init = init or {}
    final: dict = {}
    out = [None] * len(t)
    current = object()
    failures, first = 0, None
    for i, (k, ti, ok) in enumerate(zip(keys, t, success)):
        if k != current:
            current = k
            failures, first = init.get(k, (0, None))
        if failures > 0 and ttl_us is not None and ti >= first + ttl_us:
            failures, first = 0, None
        if failures >= max_attempts:
            out[i] = "locked"
        elif ok:
            out[i] = "allowed"
            failures, first = 0, None
        else:
            out[i] = "failed"
            if failures == 0:
                first = ti
            failures += 1
        final[k] = (failures, first)
    return out, final


def lockout_decisions(rows: pd.DataFrame, keys: list, max_attempts: int, ttl_us: int | None,
                      init: dict | None = None):
    """Decision frame for sorted attempts (id, username, ip, ts, t, success)."""
    outcomes, final = lockout_fold(keys, rows["t"].tolist(), rows["success"].tolist(),
                                   max_attempts, ttl_us, init)
    out = pd.DataFrame({"id": rows["id"].to_numpy(), "username": rows["username"].to_numpy(),
                        "ip": rows["ip"].to_numpy(), "ts": pd.to_datetime(rows["ts"]).to_numpy(),
                        "outcome": outcomes})
    return out, final


#: The longest block: what one task folds of a key at a time. A block is named by its start.
BLOCK_US = BUCKET_SECONDS * MICROS
#: Rows from which an hour of a key is cut further.
BLOCK_ROWS = 500_000
SUMMARY = "key string, block long, level int, until long, count int, since long"
ENTRY = "key string, block long, count int, since long"


def block_summaries(rows: pd.DataFrame, cap: int, span_us: int | None) -> pd.DataFrame:
    """How each whole block changes the state of its key, whatever that state is.

    ``rows`` (key, block, t, success) are sorted. A state is a count of
    failures, at most ``cap``, and the time of the first; it lapses ``span_us``
    after that, and a success clears it before it is full. The first line of a
    block that fits the state at its start gives the state at its end:

    - ``level`` > 0: counts from 1 to ``level`` that lapse after ``until``, cleared by a success;
    - ``level`` = 0: states that lapse by ``until``, and empty ones;
    - ``level`` = -1: all others, which grow by ``count``.
    """
    t, good = rows["t"].to_numpy(np.int64), rows["success"].to_numpy(bool)
    key, block = rows["key"].to_numpy(), rows["block"].to_numpy(np.int64)
    n = len(t)
    at = np.arange(n)
    opens = np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])]
    heads = np.flatnonzero(opens)
    group = np.cumsum(opens) - 1
    stop = np.r_[heads[1:], n][group]
    failures = np.flatnonzero(~good)
    before = np.r_[0, np.cumsum(~good)]  # failures before each row
    next_failure = np.r_[failures, n][before]
    next_success = np.r_[np.flatnonzero(good), n][np.arange(n + 1) - before]

    def episode(row, end):
        """The first failure from ``row`` on within a block that ends at ``end``; n if none."""
        found = next_failure[row]
        return np.where((row < end) & (found < end), found, n)

    inside = t - block
    if span_us is None:
        lapse = stop
    else:
        place = group * (BLOCK_US + span_us) + inside
        lapse = np.minimum(np.searchsorted(place, place + span_us), stop)
    full = np.r_[failures, np.full(cap, n)][before[:-1] + cap - 1]
    success = next_success[:-1]
    cleared = success < np.minimum(np.minimum(lapse, full), stop)
    follow = np.where(cleared, episode(np.minimum(success + 1, n), stop),
                      np.where(lapse < stop, episode(lapse, stop), at))
    follow = np.r_[follow, n]
    while not np.array_equal(follow, twice := follow[follow]):
        follow = twice
    counts = np.r_[np.minimum(cap, before[stop] - before[:-1]), 0]
    since = np.r_[t, 0]

    def lines(rows_at, level, until, last):
        return pd.DataFrame({"key": key[rows_at], "block": block[rows_at], "level": level, "until": until,
                             "count": counts[last], "since": since[last]})

    ends = stop[heads]
    first_success = next_success[heads]
    level = cap - 1 - (before[first_success] - before[heads])
    some = (first_success < ends) & (level > 0)
    success = first_success[some]
    clearing = lines(heads[some], level[some], t[success], follow[episode(success + 1, ends[some])])

    possible = opens.copy()
    if span_us is not None:
        possible[1:] |= (inside[:-1] < span_us) & (t[1:] != t[:-1])
    starts = np.flatnonzero(possible)
    last = follow[episode(starts, stop[starts])]
    final = np.r_[(last[1:] != last[:-1]) | (group[starts[1:]] != group[starts[:-1]]), True]
    lapsed = lines(starts[final], 0, t[starts[final]], last[final])

    grown = lines(heads, -1, 0, np.full(len(heads), n))
    grown["count"] = np.minimum(cap, before[ends] - before[heads])
    return pd.concat([clearing, lapsed, grown], ignore_index=True)


def _summarise(cap: int, span_us: int | None):
    """mapInPandas body over sorted rows: the summaries of all blocks, each taken whole."""
    def summary(parts):
        rows = pd.concat(parts, ignore_index=True)
        copies = (rows["id"] == rows["id"].shift()) & (rows["key"] == rows["key"].shift())
        return block_summaries(rows[~copies], cap, span_us)

    def run(batches):
        waiting: list = []
        for pdf in batches:
            if not len(pdf):
                continue
            key, block = pdf["key"].to_numpy(), pdf["block"].to_numpy()
            same = (key == key[-1]) & (block == block[-1])
            cut = len(pdf) - int(same.sum())
            past = waiting and (waiting[-1]["key"].iat[-1], waiting[-1]["block"].iat[-1]) != (key[-1], block[-1])
            if cut or past:
                yield summary([*waiting, pdf.iloc[:cut]])
                waiting = []
            waiting.append(pdf.iloc[cut:])
        if waiting:
            yield summary(waiting)
    return run


def _enter_blocks(cap: int, span_us: int | None):
    """mapInPandas body over sorted summaries: the state in which a key enters each block, if any is left."""
    def run(batches):
        current, place, decided = None, None, False
        count = since = 0
        for pdf in batches:
            out = []
            for key, block, level, until, added, start in pdf.itertuples(index=False, name=None):
                if key != current:
                    current, place, count = key, None, 0
                lapse = since + span_us if span_us is not None else float("inf")
                if block != place:
                    place, decided = block, False
                    if count and lapse > block:
                        out.append((key, block, count, since))
                if decided:
                    continue
                if level < 0:
                    count, decided = min(cap, count + added), True
                elif (1 <= count <= level and until < lapse) if level else (not count or lapse <= until):
                    count, since, decided = added, start, True
            yield pd.DataFrame(out, columns=["key", "block", "count", "since"])
    return run


def _folder(decide, key: str):
    """mapInPandas body: fold a partition sorted by (key, block, kind, t, id), batch by batch.

    Rows of kind 0 hold the state in which a key enters a block. A block may
    straddle two Arrow batches, so its state is carried into the next batch.
    Redelivered copies of a request share key, time and id, so they sit next
    to each other and are dropped here instead of by a separate shuffle.
    """
    def run(batches):
        carry: dict = {}
        last_id = None
        for pdf in batches:
            entry = pdf["kind"] == 0
            for k, block, count, since in pdf.loc[entry, ["key", "block", "count", "since"]].itertuples(
                    index=False, name=None):
                carry[k, block] = count, since
            pdf = pdf[~entry]
            ids = pdf["id"].to_numpy()
            if not len(ids):
                continue
            keep = np.r_[ids[0] != last_id, ids[1:] != ids[:-1]]
            last_id = ids[-1]
            pdf = pdf[keep].rename(columns={"key": key})
            if not len(pdf):
                continue
            keys = list(zip(pdf[key].tolist(), pdf["block"].tolist()))
            out, final = decide(pdf, keys, carry)
            carry = {k: state for k, state in carry.items() if k > keys[-1]} | {keys[-1]: final[keys[-1]]}
            yield out
    return run


def cut_blocks(rows: DataFrame, most: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block``, the start of the block that holds a row (key, t, ...), in microseconds.

    A block is an hour of a key. Where that hour has more than ``most`` rows,
    it is cut between seconds into blocks of about ``most`` rows; only a single
    second with more rows makes a larger one. The cuts are broadcast: there are
    at most two for every ``most`` rows of the input.
    """
    hour = F.floor(F.col("t") / F.lit(BLOCK_US)) * F.lit(BLOCK_US)
    times = rows.select("key", hour.alias("_hour"), "t")
    busy = times.groupBy("key", "_hour").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    seconds = (times.join(F.broadcast(busy), ["key", "_hour"], "left_semi")
               .groupBy("key", "_hour", (F.floor(F.col("t") / F.lit(MICROS)) * F.lit(MICROS)).alias("_second"))
               .agg(F.count(F.lit(1)).alias("_n")))
    upto = Window.partitionBy("key", "_hour").orderBy("_second").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (seconds.withColumn("_part", F.floor((F.sum("_n").over(upto) - F.col("_n")) / F.lit(most)))
            .groupBy("key", "_hour", "_part").agg(F.min("_second").alias("_start"))
            .groupBy("key", "_hour").agg(F.collect_list("_start").alias("_starts")))
    start = F.array_max(F.filter("_starts", lambda at: at <= F.col("t")))
    return (rows.withColumn("_hour", hour).join(F.broadcast(cuts), ["key", "_hour"], "left")
            .select(*rows.columns, F.coalesce(start, F.col("_hour")).alias("block")))


def _fold_in_blocks(rows: DataFrame, key: str, cap: int, span_us: int | None, decide, schema,
                    most: int) -> DataFrame:
    """Fold the rows (id, ts, t, success, ...) of each key in order of time, a block at a time.

    No task holds more of a key than one block: blocks are summarised on their
    own, the summaries of a key give the state in which it enters each block,
    and from there each block is folded on its own.
    """
    rows = cut_blocks(rows.withColumnRenamed(key, "key"), most)
    summaries = (rows.select("key", "block", "t", "id", "success").repartition("key", "block")
                 .sortWithinPartitions("key", "block", "t", "id").mapInPandas(_summarise(cap, span_us), SUMMARY))
    entries = (summaries.repartition("key").sortWithinPartitions("key", "block", F.desc("level"), "until")
               .mapInPandas(_enter_blocks(cap, span_us), ENTRY))
    zero = F.lit(0)
    rows = rows.select("*", F.lit(1).alias("kind"), zero.alias("count"), zero.cast("long").alias("since"))
    entries = entries.select("*", zero.alias("kind"), zero.cast("long").alias("id"), zero.cast("long").alias("t"),
                             F.lit(False).alias("success"))
    return (rows.unionByName(entries, allowMissingColumns=True).repartition("key", "block")
            .sortWithinPartitions("key", "block", "kind", "t", "id").mapInPandas(_folder(decide, key), schema))


def requests_once(log: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per request id (redelivered copies are identical).

    Copies also agree in the columns ``dealt_by``. Naming those that a later
    step deals the rows by saves moving every row twice.
    """
    rows = log.repartition(*dealt_by) if dealt_by else log
    return rows.dropDuplicates([*dealt_by, "id"])


def rate_limit(log: DataFrame, limit: int = 100, window_seconds: int = 60,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per-address anchored-window rate limit; invalid or null addresses are denied.

    To the fold, each request is a failure that counts, and an address at the
    limit stays there until its window lapses. ``block_rows`` bounds what one
    task folds of an address at a time.
    """
    ship_package(log.sparkSession)
    reqs = log.select("id", "ts", "ip", epoch_micros(F.col("ts")).alias("t"), F.lit(False).alias("success"))
    ok = valid_ip(F.col("ip"))
    invalid = requests_once(reqs.where(~ok)).select("id", "ip", "ts", F.lit(False).alias("allowed"),
                                     F.lit("invalid_ip").alias("reason"),
                                     F.lit(None).cast("timestamp_ntz").alias("window_start"))
    window_us = window_seconds * MICROS

    def decide(pdf, keys, states):
        return rate_decisions(pdf, keys, limit, window_us, states)

    return invalid.unionByName(
        _fold_in_blocks(reqs.where(ok), "ip", limit, window_us, decide, RATE_SCHEMA, block_rows))


def login_attempts(log: DataFrame) -> DataFrame:
    """Sign-in attempts: '/login' rows with a username and a result (copies included)."""
    return log.where((F.col("path") == "/login") & F.col("username").isNotNull()
                     & F.col("success").isNotNull())


def login_lockout(log: DataFrame, max_attempts: int = 3, ttl_seconds: int | None = 1800,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Lock a username after ``max_attempts`` failures; success resets; locks lapse after ttl.

    With ``ttl_seconds`` None locks never lapse. ``block_rows`` bounds what one
    task folds of a username at a time.
    """
    ship_package(log.sparkSession)
    attempts = login_attempts(log).select("id", "username", "ip", "ts", "success",
                                          epoch_micros(F.col("ts")).alias("t"))
    ttl_us = None if ttl_seconds is None else ttl_seconds * MICROS

    def decide(pdf, keys, states):
        return lockout_decisions(pdf, keys, max_attempts, ttl_us, states)

    return _fold_in_blocks(attempts, "username", max_attempts, ttl_us, decide, LOCK_SCHEMA, block_rows)


def refused_logins(lockouts: DataFrame) -> DataFrame:
    """Audit rows of failed and locked sign-ins."""
    return lockouts.where(F.col("outcome").isin("failed", "locked")).select(
        "id", F.concat(F.col("outcome"), F.lit("_login")).alias("action"),
        F.col("ts").alias("timestamp"), F.col("username").alias("user_id"),
        F.col("ip").alias("ip_address"))


def limited_requests(limits: DataFrame) -> DataFrame:
    """Audit rows of requests over the rate limit."""
    return limits.where(F.col("reason") == "rate_limited").select(
        "id", F.lit("rate_limited").alias("action"), F.col("ts").alias("timestamp"),
        F.lit(None).cast("string").alias("user_id"), F.col("ip").alias("ip_address"))


def security_audit(lockouts: DataFrame, limits: DataFrame) -> DataFrame:
    """Audit rows: failed and locked sign-ins, and rate-limited requests."""
    return refused_logins(lockouts).unionByName(limited_requests(limits))
