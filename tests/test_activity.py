import datetime as dt
import os

from campusflow.sources.schemas import SCHEMAS
from campusflow.sources.tables import read_table, table_path
from campusflow.streaming.activity import COUNTS, LIVE_ACTIVITY_SQL, SOURCES, current_activity, live_activity
from tests.conftest import assert_same_rows


def test_activity_matches_sql(spark, duck, root):
    assert_same_rows(live_activity(spark, root), duck, LIVE_ACTIVITY_SQL)


def test_tables_stored_as_folders_of_parts(spark, tmp_path, duck, root):
    for source in SOURCES:
        read_table(spark, root, source).repartition(3).write.parquet(table_path(str(tmp_path), source))
    assert_same_rows(live_activity(spark, str(tmp_path)), duck, LIVE_ACTIVITY_SQL)


def test_nothing_has_arrived_yet(spark, tmp_path):
    folders = {source: str(tmp_path / source) for source in SOURCES}
    for folder in folders.values():
        os.mkdir(folder)
    assert live_activity(spark, str(tmp_path), folders).count() == 0


def test_late_and_repeated_rows_across_a_restart(spark, tmp_path):
    """Made-up rows: a batch with repeats and late rows arrives after the first counts were shown."""
    hour = lambda h: dt.datetime(2024, 1, 1, h, 30)
    folders = {source: str(tmp_path / source) for source in SOURCES}

    def deliver(source, rows):
        rows = [tuple(row.get(c) for c in SCHEMAS[source].names) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[source]).coalesce(1).write.mode("append").parquet(folders[source])

    def counts():
        frame = live_activity(spark, str(tmp_path), folders, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        return {r.hour.hour: tuple(r[c] for c in COUNTS) for r in frame.collect()}

    page = lambda i, h, **more: {"id": i, "ts": hour(h), "path": "/", **more}
    deliver("registrations", [{"seq": 1, "submitted_at": hour(3)}])
    deliver("review_decisions", [{"seq": 1, "decided_at": hour(3), "status": "verified"},
                                 {"seq": 2, "decided_at": hour(3), "status": "Verified"}])
    deliver("access_log", [page(63, 3), page(64, 3), page(64, 3), page(65, 5, path="/login", success=False)])
    assert counts() == {3: (1, 1, 0, 2, 0), 5: (0, 0, 0, 1, 1)}
    deliver("access_log", [page(64, 3), page(66, 3), page(67, 1, path="/login", success=True), page(68, 5)])
    deliver("review_decisions", [{"seq": 3, "decided_at": hour(9), "status": "rejected"}, {"seq": 4, "status": "rejected"}])

    # The commit of the first batch is lost, as when a run is stopped right before it: the batch runs again.
    commits = tmp_path / "ckpt" / "commits"
    for name in ("0", ".0.crc"):
        if os.path.exists(commits / name):
            os.remove(commits / name)
    want = {1: (0, 0, 0, 1, 0), 3: (1, 1, 0, 3, 0), 5: (0, 0, 0, 2, 1), 9: (0, 0, 1, 0, 0)}
    assert counts() == want
    assert counts() == want  # nothing new
    assert current_activity(spark, str(tmp_path / "out")).count() == len(want)
