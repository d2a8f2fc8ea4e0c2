import datetime as dt

import pytest

from campusflow.operators import metrics as M
from campusflow.plans import dashboard as Q
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (Q.dashboard_kpis, Q.DASHBOARD_KPIS_SQL),
    (Q.student_count, Q.STUDENT_COUNT_SQL),
    (Q.documents_per_status, Q.DOCUMENTS_PER_STATUS_SQL),
    (Q.payment_status_counts, Q.PAYMENT_STATUS_COUNTS_SQL),
    (Q.students_per_programme, Q.STUDENTS_PER_PROGRAMME_SQL),
    (Q.programme_popularity, Q.PROGRAMME_POPULARITY_SQL),
    (Q.top_programmes, Q.TOP_PROGRAMMES_SQL),
    (Q.student_metrics, Q.STUDENT_METRICS_SQL),
    (Q.retention_rate, Q.RETENTION_RATE_SQL),
    (Q.verification_rate, Q.VERIFICATION_RATE_SQL),
    (Q.document_turnaround_by_status, Q.DOCUMENT_TURNAROUND_BY_STATUS_SQL),
    (Q.document_summary, Q.DOCUMENT_SUMMARY_SQL),
    (Q.registration_growth, Q.REGISTRATION_GROWTH_SQL),
    (Q.programme_growth, Q.PROGRAMME_GROWTH_SQL),
    (Q.daily_enrolments, Q.DAILY_ENROLMENTS_SQL),
    (Q.enrolment_forecast, Q.ENROLMENT_FORECAST_SQL),
    (Q.programme_enrolment_forecast, Q.PROGRAMME_ENROLMENT_FORECAST_SQL),
    (Q.pending_payment_reminders, Q.PENDING_PAYMENT_REMINDERS_SQL),
    (Q.metric_bundle, Q.METRIC_BUNDLE_SQL),
    (Q.duplicate_transactions, Q.DUPLICATE_TRANSACTIONS_SQL),
])
def test_dashboard_matches_sql(spark, duck, root, query, sql):
    assert_same_rows(query(spark, root), duck, sql)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "date date, count bigint")


def test_forecast_exact_line(spark):
    d0 = dt.date(2024, 1, 1)
    daily = _daily(spark, [(d0, 1), (d0 + dt.timedelta(1), 2), (d0 + dt.timedelta(3), 4)])
    rows = M.enrolment_forecast(daily).orderBy("date").collect()
    assert len(rows) == 30
    assert rows[0].slope == pytest.approx(1.0) and rows[0].r_squared == pytest.approx(1.0)
    assert rows[0].predicted == pytest.approx(5.0) and rows[-1].predicted == pytest.approx(34.0)
    assert rows[0].date == d0 + dt.timedelta(4) and rows[0].trend == "increasing"


def test_forecast_flat_and_single_day(spark):
    d0 = dt.date(2024, 1, 1)
    flat = M.enrolment_forecast(_daily(spark, [(d0, 3), (d0 + dt.timedelta(1), 3)])).first()
    assert flat.slope == 0.0 and flat.trend == "decreasing" and flat.r_squared is None
    one = M.enrolment_forecast(_daily(spark, [(d0, 7)])).first()
    assert (one.slope, one.intercept, one.r_squared, one.predicted) == (0.0, 7.0, None, 7.0)
    assert M.enrolment_forecast(_daily(spark, [])).count() == 0


def test_metric_bundle_names(spark, root):
    rows = {r.metric: r.value for r in Q.metric_bundle(spark, root).collect()}
    kpi = Q.dashboard_kpis(spark, root).first()
    assert rows["total_programmes"] == kpi.total_programmes
    assert rows["active_students"] == kpi.active_students
    assert rows["pending_documents"] == kpi.pending_documents
    assert any(k.startswith("payment_status:") for k in rows)
    picked = Q.metric_bundle(spark, root, names=["retention_rate"]).collect()
    assert [r.metric for r in picked] == ["retention_rate"]
    with pytest.raises(ValueError):
        Q.metric_bundle(spark, root, names=["nope"])
