import os

import pytest
from pyspark.sql import functions as F

from campusflow.operators import access as A
from campusflow.sources.tables import Tables
from campusflow.streaming import access_stream as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_log(spark, root, folder, parts=4):
    """Write the access log as ``parts`` files in id order, as a log shipper would."""
    log = Tables(spark, root).access_log
    bounds = log.agg(F.min("id"), F.max("id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        chunk = log.where((F.col("id") >= lo) & (F.col("id") < lo + step)).orderBy("id")
        path = os.path.join(folder, f"staged-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(paths, incoming, upto):
    os.makedirs(incoming, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(incoming, f"part-{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture(scope="module")
def staged(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("staged"))
    return _split_log(spark, root, folder)


def test_rate_stream_equals_batch_across_restart(spark, root, staged, tmp_path):
    incoming = str(tmp_path / "incoming")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(staged, incoming, 2)
    S.rate_limit_stream(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt, finish=False)
    _deliver(staged, incoming, len(staged))
    got = S.rate_limit_stream(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt)
    want = A.rate_limit(Tables(spark, root).access_log)
    assert _rows(got) == _rows(want)


def test_lockout_stream_replayed_batch_is_not_repeated(spark, root, staged, tmp_path):
    incoming = str(tmp_path / "incoming")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(staged, incoming, 3)
    S.login_lockout_stream(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt, finish=False)
    # Forget that the last batch was committed: the restart must replay it.
    commits = os.path.join(ckpt, "login_lockout_stream", "stream", "commits")
    commits = commits if os.path.isdir(commits) else os.path.join(ckpt, "stream", "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _deliver(staged, incoming, len(staged))
    got = S.login_lockout_stream(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt)
    want = A.login_lockout(Tables(spark, root).access_log)
    got_rows = _rows(got)
    assert len({r[0] for r in got_rows}) == len(got_rows)
    assert got_rows == _rows(want)


def test_late_rows_go_to_side_output(spark, root, tmp_path):
    import datetime as dt
    log = ("id bigint, ts timestamp_ntz, ip string, method string, path string, username string, "
           "success boolean, user_agent string")
    t0 = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame(
        [(1, t0, "10.0.0.1", "GET", "/", None, None, None),
         (2, t0 + dt.timedelta(hours=20), "10.0.0.1", "GET", "/", None, None, None),
         (3, t0 + dt.timedelta(hours=1), "10.0.0.2", "GET", "/", None, None, None),
         (4, t0 + dt.timedelta(hours=9), "10.0.0.2", "GET", "/", None, None, None),
         (4, t0 + dt.timedelta(hours=9), "10.0.0.2", "GET", "/", None, None, None)], log)
    incoming = str(tmp_path / "incoming")
    first.coalesce(1).write.parquet(incoming)
    spec = S.rate_spec()
    job = S.KeyedFoldStream(spark, [spec], incoming, str(tmp_path / "out"),
                            str(tmp_path / "ckpt"), glob="*.parquet")
    job.run_available()
    job.finish()
    assert sorted(r.id for r in job.results(spec).collect()) == [1, 2, 4]
    assert [r.id for r in job.late_rows().collect()] == [3]
    # The log is closed: what comes now is late, and no decision changes.
    first.where("id = 2").selectExpr("5L as id", *first.columns[1:]).write.mode("append").parquet(incoming)
    job.run_available()
    assert sorted(r.id for r in job.results(spec).collect()) == [1, 2, 4]
    assert sorted(r.id for r in job.late_rows().collect()) == [3, 5]


def test_folders_have_their_own_checkpoints(spark, root, tmp_path):
    log = Tables(spark, root).access_log
    for number in (1, 2):
        log.where(F.col("id") % 50 == number).coalesce(1).write.parquet(str(tmp_path / str(number) / "access_log.parquet"))
        folder = str(tmp_path / str(number) / "access_log.parquet")
        got = {r.id for r in S.rate_limit_stream(spark, root, folder).collect()}
        assert got == {r.id for r in log.where(F.col("id") % 50 == number).collect()}


def _files(folder):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_audit_trail_from_streams(spark, root, staged, tmp_path):
    incoming, out, ckpt = (str(tmp_path / name) for name in ("incoming", "out", "ckpt"))
    _deliver(staged, incoming, 3)
    S.security_audit_trail(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt, finish=False)
    before = _files(f"{out}/audit_requests") | _files(f"{out}/audit_logins")
    _deliver(staged, incoming, len(staged))
    got = S.security_audit_trail(spark, root, incoming, out_dir=out, checkpoint_dir=ckpt)
    log = Tables(spark, root).access_log
    want = A.security_audit(A.login_lockout(log), A.rate_limit(log))
    assert _rows(got) == _rows(want)
    after = _files(f"{out}/audit_requests") | _files(f"{out}/audit_logins")
    assert before and before.items() <= after.items()  # appended files stay untouched


def test_log_stored_as_a_folder_of_parts(spark, root, tmp_path):
    Tables(spark, root).access_log.where("id % 20 = 0").repartition(3).write.parquet(str(tmp_path / "access_log.parquet"))
    got = S.login_lockout_stream(spark, str(tmp_path))
    want = A.login_lockout(Tables(spark, str(tmp_path)).access_log)
    assert got.count() > 0 and _rows(got) == _rows(want)
