import json
import os

import pytest
from campusflow.plans import report_job as J


def test_report_export_validates_before_writing(spark, root, tmp_path):
    with pytest.raises(ValueError):
        J.report_export(spark, root, ["enrollment", "attendance"], out_dir=str(tmp_path))
    with pytest.raises(ValueError):
        J.report_export(spark, root, ["enrollment"], "2024-02-01", "2024-01-01",
                        out_dir=str(tmp_path))
    assert not any(os.scandir(tmp_path))


def test_daily_report_reruns_replace_the_day(spark, root, tmp_path):
    first = J.daily_report(spark, root, "2024-03-05 10:00:00", out_dir=str(tmp_path)).collect()
    again = J.daily_report(spark, root, "2024-03-05 10:00:00", out_dir=str(tmp_path)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert {r.report_type for r in first} == {"enrollment", "financial", "verification"}
    days = os.listdir(tmp_path / "daily_reports")
    assert days == ["day=2024-03-04"]
    empty = J.daily_report(spark, root, "2030-01-02", out_dir=str(tmp_path)).collect()
    assert [r.detail_rows for r in empty] == [0, 0, 0]


def test_custom_sql_binds_parameters(spark, root):
    got = J.custom_sql_report(spark, root, "SELECT count(*) AS n FROM students WHERE status = :s",
                              {"s": "active"}).first().n
    from campusflow.plans import dashboard
    assert got == dashboard.student_metrics(spark, root).first().active_students
    assert J.custom_sql_report(spark, root).count() > 0


def test_failed_run_removes_only_what_it_created(spark, root, tmp_path, monkeypatch):
    base = tmp_path / "reports"
    (base / "financial").mkdir(parents=True)
    (base / "financial" / "kept.txt").write_text("from an earlier run")
    calls = []
    real = J._write

    def failing(df, path, fmt):
        calls.append(path)
        if "verification" in path:
            raise RuntimeError("disk full")
        real(df, path, fmt)

    monkeypatch.setattr(J, "_write", failing)
    with pytest.raises(RuntimeError):
        J.run_reports(spark, root, ["enrollment", "financial", "verification"], "2024-01-01",
                      "2024-01-31", None, "csv", str(base))
    assert not (base / "enrollment").exists()
    assert (base / "financial" / "kept.txt").exists()
    assert not (base / "verification").exists()
