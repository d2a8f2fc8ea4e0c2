"""The nightly run: its counts, its published state, and failures at every step."""

import pytest
from pyspark.sql import functions as F

from campusflow.plans import calendar, intake, nightly
from campusflow.sources import releases
from campusflow.sources.releases import Releases
from campusflow.sources.tables import Tables


@pytest.fixture(scope="module")
def run(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nightly"))
    return {r.stage: r for r in nightly.nightly_intake_run(spark, root, folder).collect()}, Releases(spark, f"{folder}/releases")


def test_counts(spark, root, run):
    counts, _ = run
    t = Tables(spark, root)
    waiting = {"registrations": t.registrations, "uploads": t.intake_requests.where("stored_id is null"),
               "reviews": t.review_decisions, "calendar": t.event_patches}
    assert counts.keys() == waiting.keys()
    for stage, requests in waiting.items():
        assert counts[stage].requests == requests.select("seq").distinct().count()
        assert counts[stage].requests == counts[stage].accepted + counts[stage].rejected
        assert counts[stage].accepted and counts[stage].rejected
    signups = intake.registration_intake(spark, root).where("outcome = 'accepted'").count()
    assert counts["registrations"].accepted == signups


def test_published_state(spark, root, run):
    counts, published = run
    t = Tables(spark, root)
    assert published.latest() == 1
    students = published.read("students")
    assert students.count() == t.students.count() + counts["registrations"].accepted
    rejected = {r.stage: r.n for r in published.read("rejected_requests").groupBy("stage").agg(F.count("reason").alias("n")).collect()}
    assert rejected == {stage: row.rejected for stage, row in counts.items()}
    for table in ("students", "student_documents", "mobile_devices", "audit_logs", "calendar_events"):
        rows = published.read(table)
        assert rows.count() == rows.select("id").distinct().count() > 0
    assert published.read("outbox").count() == counts["registrations"].accepted + counts["reviews"].accepted
    log = t.intake_requests.where("kind = 'audit' and stored_id is not null").select("seq").distinct().count()
    audit = published.read("audit_logs")
    assert audit.where("action like 'document_%'").count() >= counts["reviews"].accepted
    assert audit.count() >= log + counts["reviews"].accepted
    patched = calendar.event_patch(spark, root).drop("patched", "reason")
    assert published.read("calendar_events").exceptAll(patched).isEmpty()


def test_decisions_reach_documents_uploaded_the_same_night(spark, root, run):
    _, published = run
    new = published.read("uploaded_documents").count() - Tables(spark, root).student_documents.count()
    assert new > 0 and published.read("student_documents").count() == published.read("uploaded_documents").count()


@pytest.mark.parametrize("broken", ["students", "uploads_outcomes", "student_documents", "calendar_events", "intake_runs", "manifest"])
def test_a_failure_keeps_the_version_before(spark, root, tmp_path, monkeypatch, broken):
    published = Releases(spark, f"{tmp_path}/releases")
    first = published.draft()
    first.write("students", spark.range(3))
    first.publish()
    real = releases.write_and_reload

    def failing(df, path, *rest):
        if path.endswith("/" + broken):
            raise OSError("disk full")
        return real(spark.createDataFrame([], df.schema) if broken == "manifest" else df, path, *rest)

    monkeypatch.setattr(releases, "write_and_reload", failing)
    if broken == "manifest":
        monkeypatch.setattr(Releases, "_publish", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        nightly.nightly_intake_run(spark, root, str(tmp_path))
    assert published.latest() == 1 and published.read("students").count() == 3


def test_two_jobs_cannot_publish_the_same_version(spark, tmp_path, monkeypatch):
    published = Releases(spark, str(tmp_path))
    one, other = published.draft(), published.draft()
    one.write("a", spark.range(1))
    other.write("b", spark.range(2))
    assert one.publish() == 1 and other.publish() == 2
    assert published.tables().keys() == {"a", "b"} and published.tables(1).keys() == {"a"}
    monkeypatch.setattr(Releases, "latest", lambda self: 1)
    with pytest.raises(RuntimeError):
        one.publish()
