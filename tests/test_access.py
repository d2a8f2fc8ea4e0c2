import datetime as dt
import ipaddress

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from campusflow.functions.formats import ip_version
from campusflow.operators import access as A
from campusflow.plans import access as Q
from campusflow.sources.tables import Tables
from tests.conftest import assert_same_rows

LOG = ("id bigint, ts timestamp_ntz, ip string, method string, path string, username string, "
       "success boolean, user_agent string")
T0 = dt.datetime(2024, 1, 1)


def test_ip_validity_matches_sql(spark, duck, root):
    assert_same_rows(Q.ip_validity(spark, root), duck, Q.IP_VALIDITY_SQL)


def _python_version(text):
    if text is None or text != text.strip() or "%" in text:
        return None
    try:
        return ipaddress.ip_address(text).version
    except ValueError:
        return None


IP_CASES = ["1.2.3.4", "01.2.3.4", "256.1.1.1", "1.2.3", " 1.2.3.4", "", "::", "::1",
            "1::", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "::ffff:1.2.3.4", "fe80::1:2",
            "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "12345::", "g::1", ":1::", "1:::2",
            "2001:DB8::8:800:200C:417A", "::1.2.3.04", "0.0.0.0", "255.255.255.255"]


def test_ip_rule_matches_standard_library(spark):
    df = spark.createDataFrame([(c,) for c in IP_CASES], "ip string")
    got = {r.ip: r.v for r in df.select("ip", ip_version(F.col("ip")).alias("v")).collect()}
    assert got == {c: _python_version(c) for c in IP_CASES}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.ip_addresses().map(str),
                          st.text(alphabet="0123456789abcdef:.", min_size=1, max_size=20)),
                min_size=1, max_size=40))
def test_ip_rule_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r.v for r in df.select(ip_version(F.col("ip")).alias("v")).collect()]
    assert got == [_python_version(t) for t in texts]


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_rate_limit_window_anchored_at_first_request(spark):
    rows = [(i + 1, T0 + dt.timedelta(seconds=s), "10.0.0.1", "GET", "/", None, None, None)
            for i, s in enumerate([30, 50, 70, 90])]
    rows.append((9, T0, "bad ip", "GET", "/", None, None, None))
    got = {r.id: r for r in A.rate_limit(_log(spark, rows), limit=2).collect()}
    assert [got[i].allowed for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert got[4].window_start == T0 + dt.timedelta(seconds=90)
    assert got[3].reason == "rate_limited" and got[9].reason == "invalid_ip"
    assert got[9].window_start is None


def test_lockout_example(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [(1, at(0), "1.1.1.1", "POST", "/login", "u", False, None),
            (2, at(1), "1.1.1.1", "POST", "/login", "u", False, None),
            (3, at(2), "1.1.1.1", "POST", "/login", "u", False, None),
            (4, at(3), "1.1.1.1", "POST", "/login", "u", True, None),
            (5, at(31), "1.1.1.1", "POST", "/login", "u", True, None),
            (5, at(31), "1.1.1.1", "POST", "/login", "u", True, None)]
    log = _log(spark, rows)
    got = {r.id: r.outcome for r in A.login_lockout(log).collect()}
    assert got == {1: "failed", 2: "failed", 3: "failed", 4: "locked", 5: "allowed"}
    never = {r.id: r.outcome for r in A.login_lockout(log, ttl_seconds=None).collect()}
    assert never[4] == "locked" and never[5] == "locked"


def _brute_rate(rows, limit=100, window=60):
    state, out = {}, {}
    seen = {}
    for r in rows:
        seen[r.id] = r
    for r in sorted(seen.values(), key=lambda r: (r.ip is None, r.ip or "", r.ts, r.id)):
        if _python_version(r.ip) is None:
            out[r.id] = (False, "invalid_ip", None)
            continue
        ws, c = state.get(r.ip, (None, 0))
        if ws is None or r.ts >= ws + dt.timedelta(seconds=window):
            ws, c = r.ts, 1
            out[r.id] = (True, None, ws)
        elif c < limit:
            c += 1
            out[r.id] = (True, None, ws)
        else:
            out[r.id] = (False, "rate_limited", ws)
        state[r.ip] = (ws, c)
    return out


def test_rate_limit_matches_sequential_loop(spark, root):
    log = Tables(spark, root).access_log
    got = {r.id: (r.allowed, r.reason, r.window_start) for r in A.rate_limit(log, limit=5).collect()}
    assert got == _brute_rate(log.collect(), limit=5)


def _brute_lock(rows, max_attempts=3, ttl=1800):
    seen = {r.id: r for r in rows if r.path == "/login" and r.username is not None
            and r.success is not None}
    state, out = {}, {}
    for r in sorted(seen.values(), key=lambda r: (r.username, r.ts, r.id)):
        f, first = state.get(r.username, (0, None))
        if f > 0 and ttl is not None and r.ts >= first + dt.timedelta(seconds=ttl):
            f, first = 0, None
        if f >= max_attempts:
            out[r.id] = "locked"
        elif r.success:
            out[r.id] = "allowed"
            f, first = 0, None
        else:
            out[r.id] = "failed"
            if f == 0:
                first = r.ts
            f += 1
        state[r.username] = (f, first)
    return out


@pytest.mark.parametrize("ttl", [1800, None])
def test_lockout_matches_sequential_loop(spark, root, ttl):
    log = Tables(spark, root).access_log
    got = {r.id: r.outcome for r in A.login_lockout(log, ttl_seconds=ttl).collect()}
    assert got == _brute_lock(log.collect(), ttl=ttl)


def test_sessions_cross_hour_buckets(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [(i + 1, at(s), "10.0.0.1", "GET", "/", None, None, None)
            for i, s in enumerate([3590, 3620, 3650, 3700, 7300, 7330, 20000])]
    reqs = _log(spark, rows).select("id", "ip", "ts",
                                    A.epoch_micros(F.col("ts")).alias("t"))
    got = {r.id: r.session for r in A.sessionize(reqs, "ip", 60).collect()}
    t = lambda s: int((at(s) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert got == {1: t(3590), 2: t(3590), 3: t(3590), 4: t(3590), 5: t(7300), 6: t(7300),
                   7: t(20000)}


def test_rate_limit_on_a_continuous_burst(spark):
    # Made-up traffic: one address every 7 seconds for two hours, no quiet minute.
    rows = [(i + 1, T0 + dt.timedelta(seconds=7 * i), "203.0.113.9", "GET", "/", None, None, None)
            for i in range(1100)]
    rows += [(5000 + i, T0 + dt.timedelta(seconds=7 * i), "203.0.113.9", "GET", "/", None, None, None)
             for i in range(0, 1100, 97)]
    log = _log(spark, rows)
    want = _brute_rate(log.collect(), limit=6)
    for block_rows in (A.BLOCK_ROWS, 100, 3):  # 3 rows take less time than a window of the limit
        got = {r.id: (r.allowed, r.reason, r.window_start)
               for r in A.rate_limit(log, limit=6, block_rows=block_rows).collect()}
        assert got == want, block_rows


def test_lockout_on_made_up_attack(spark):
    import random
    rng = random.Random(7)
    # Made-up sign-ins: one account attacked every few seconds for hours, with some successes.
    rows, t = [], T0
    for i in range(900):
        t += dt.timedelta(seconds=rng.choice([0, 1, 2, 5, 40, 400]))
        rows.append((i + 1, t, "198.51.100.4", "POST", "/login", "admin", rng.random() < 0.2, None))
    log = _log(spark, rows)
    for ttl, attempts, block_rows in ((600, 3, A.BLOCK_ROWS), (1800, 1, 2), (None, 2, 5), (600, 3, 4)):
        got = {r.id: r.outcome for r in A.login_lockout(
            log, max_attempts=attempts, ttl_seconds=ttl, block_rows=block_rows).collect()}
        assert got == _brute_lock(log.collect(), max_attempts=attempts, ttl=ttl), (ttl, attempts, block_rows)


def test_a_busy_hour_is_cut_by_rows(spark):
    # Made-up traffic: one address with 20 requests a second for ten minutes, another with one a minute.
    second = F.floor(F.col("id") / 20)
    busy = spark.range(12_000).select(F.lit("a").alias("key"), (second * A.MICROS + F.col("id") % 20).alias("t"))
    quiet = spark.range(60).select(F.lit("b").alias("key"), (F.col("id") * 60 * A.MICROS).alias("t"))
    blocks = A.cut_blocks(busy.unionByName(quiet), 1000).groupBy("key", "block").agg(
        F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last")).orderBy("key", "block").collect()
    assert [(r.key, r.n) for r in blocks] == [("a", 1000)] * 12 + [("b", 60)]
    assert all(r.block <= r["first"] for r in blocks)
    assert all(one["last"] < two.block for one, two in zip(blocks[:11], blocks[1:12]))
