"""Roster, review queue, catalogue, lookups and audiences.

Child tables are aggregated per key before they meet their parent, so each
join sees one row per key; small fixed tables such as programmes are left
to the planner, which broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.dates import midnight, ts_lit
from campusflow.functions.display import document_badge, student_badge
from campusflow.operators.sequencing import rank_within_key


def _no_filter(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() in ("", "All"))


def search_pattern(term: str) -> str:
    """LIKE pattern for a search term: '%' and '_' stay wildcards, backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def pending_per_student(documents: DataFrame) -> DataFrame:
    return (documents.where(F.col("status") == "pending")
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("pending_documents")))


def roster(students: DataFrame, programmes: DataFrame, documents: DataFrame,
           term: str | None = None, programme: str | None = None) -> DataFrame:
    """Student roster, newest first, with programme name, status badge and pending documents.

    The term matches the lower-cased name or email anywhere; the programme
    is an exact programme name ('All' or empty for none).
    """
    names = programmes.select(F.col("id").alias("programme_id"), F.col("name").alias("programme"))
    rows = students.join(names, "programme_id", "left")
    if term:
        pattern = F.concat(F.lit("%"), F.lower(F.lit(term.replace("\\", "\\\\"))), F.lit("%"))
        rows = rows.where(F.like(F.lower("name"), pattern) | F.like(F.lower("email"), pattern))
    if not _no_filter(programme):
        rows = rows.where(F.col("programme") == F.lit(programme))
    pending = pending_per_student(documents).withColumnRenamed("student_id", "id")
    return (rows.join(pending, "id", "left")
            .orderBy(F.desc_nulls_last("created_at"), F.asc("id"))
            .select("id", "name", "email", "phone", "programme", "level",
                    student_badge(F.col("status")).alias("status"),
                    F.date_format("created_at", "yyyy-MM-dd").alias("created_at"),
                    F.coalesce("pending_documents", F.lit(0)).alias("pending_documents")))


def review_queue(documents: DataFrame, students: DataFrame, programmes: DataFrame,
                 status: str | None = None) -> DataFrame:
    """Documents with their student and programme, newest uploads first.

    Documents whose student does not exist drop out (inner join).
    """
    docs = documents
    if not _no_filter(status):
        docs = docs.where(F.col("status") == F.lit(status.lower()))
    people = students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                             F.col("email").alias("student_email"), "programme_id")
    names = programmes.select(F.col("id").alias("programme_id"),
                              F.col("name").alias("programme_name"))
    return (docs.join(people, "student_id", "inner").join(names, "programme_id", "left")
            .orderBy(F.desc_nulls_last("uploaded_at"), F.asc("id"))
            .select("id", "document_type", "file_path", "status", "admin_feedback",
                    F.date_format("uploaded_at", "yyyy-MM-dd HH:mm").alias("uploaded_at"),
                    "student_name", "student_email", "programme_name",
                    document_badge(F.col("status")).alias("status_badge")))


def programme_catalogue(programmes: DataFrame, students: DataFrame, levels: DataFrame,
                        programme_id=None) -> DataFrame:
    """Each programme with its student count and sorted distinct level names.

    Both children are reduced to one row per programme before joining, so
    the joins never fan out students against levels. Student ids are unique,
    so counting rows counts distinct students.
    """
    counts = (students.where(F.col("programme_id").isNotNull()).groupBy("programme_id")
              .agg(F.count("id").alias("total_students")))
    level_lists = (levels.where(F.col("programme_id").isNotNull()).groupBy("programme_id")
                   .agg(F.sort_array(F.collect_set("level_name")).alias("levels")))
    base = programmes if programme_id is None else programmes.where(F.col("id") == programme_id)
    base = base.withColumnRenamed("id", "programme_id")
    return (base.join(counts, "programme_id", "left").join(level_lists, "programme_id", "left")
            .orderBy("name", "programme_id")
            .select(F.col("programme_id").alias("id"), "name", "description",
                    F.coalesce("total_students", F.lit(0)).alias("total_students"),
                    F.coalesce("levels", F.array().cast("array<string>")).alias("levels")))


def programme_names(programmes: DataFrame) -> DataFrame:
    return programmes.select("id", "name").orderBy("name", "id")


def recent_admin_activity(decisions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest review actions (a top-k report), redelivered copies counted once."""
    actions = decisions.dropDuplicates(["seq"])
    return (actions.orderBy(F.desc_nulls_last("decided_at"), F.asc("seq")).limit(k)
            .select("seq", "admin_id",
                    F.concat(F.lit("document_"), F.coalesce("status", F.lit("null"))).alias("action"),
                    F.concat(F.lit("document "), F.col("document_id").cast("string"))
                    .alias("description"),
                    F.col("decided_at").alias("timestamp")))


def upcoming_events_per_student(students: DataFrame, events: DataFrame, as_of,
                                k: int = 10) -> DataFrame:
    """For each student with a programme, the next ``k`` events of that programme.

    The per-programme top-k runs as a window group limit, which trims each
    partition before the shuffle, so a busy programme costs no more than
    ``k`` rows per task; the trimmed events then meet the students.
    """
    start = ts_lit(midnight(as_of))
    w = Window.partitionBy("programme_id").orderBy("date", "id")
    upcoming = (events.where(F.col("programme_id").isNotNull() & (F.col("date") >= start))
                .select("programme_id", F.col("id").alias("event_id"), "title", "description", "date",
                        F.row_number().over(w).alias("rank"))
                .where(F.col("rank") <= k))
    people = students.where(F.col("programme_id").isNotNull()).select(
        F.col("id").alias("student_id"), "programme_id")
    return (people.join(upcoming, "programme_id")
            .select("student_id", "event_id", "rank", "title", "description", "date"))


def documents_newest_first(documents: DataFrame) -> DataFrame:
    """Each student's documents ranked newest first (ties by lower id, null times last)."""
    docs = documents.where(F.col("student_id").isNotNull())
    ranked = rank_within_key(docs, "student_id", "uploaded_at", "id", descending=True)
    return ranked.select("student_id", "id", "rank", "document_type", "status", "admin_feedback",
                         "uploaded_at")


def version_history(documents: DataFrame) -> DataFrame:
    """Versions per (student, document type), oldest first; the highest is the latest."""
    docs = documents.where(F.col("student_id").isNotNull()).withColumn(
        "_key", F.struct("student_id", "document_type"))
    ranked = rank_within_key(docs, "_key", "uploaded_at", "id", name="version", total="_n")
    return ranked.select("id", "student_id", "document_type", "version",
                         (F.col("version") == F.col("_n")).alias("is_latest"), "uploaded_at",
                         "file_path")


def email_lookup(keys: DataFrame, students: DataFrame) -> DataFrame:
    """Which email keys a student holds exactly; the lowest id wins if several do."""
    holders = (students.groupBy("email")
               .agg(F.min(F.struct("id", "name")).alias("s")))
    return (keys.join(holders, "email", "left")
            .select("email", F.col("s").isNotNull().alias("found"),
                    F.col("s.id").alias("student_id"), F.col("s.name").alias("name")))


def mail_audience(students: DataFrame, programme_id=None, level=None) -> DataFrame:
    """Students of any status matching every given filter (exact stored values)."""
    rows = students
    if programme_id is not None:
        rows = rows.where(F.col("programme_id") == F.lit(programme_id))
    if level is not None:
        rows = rows.where(F.col("level") == F.lit(level))
    return rows.select(F.col("id").alias("student_id"), "email")


def push_audience(students: DataFrame, recipient_type: str = "all", value=None) -> DataFrame:
    """Active students: all, or those of one programme id or stored level."""
    rows = students.where(F.col("status") == "active")
    if recipient_type == "programme":
        rows = rows.where(F.col("programme_id") == F.lit(value))
    elif recipient_type == "level":
        rows = rows.where(F.col("level") == F.lit(value))
    elif recipient_type != "all":
        raise ValueError(f"unknown recipient_type {recipient_type!r}")
    return rows.select(F.col("id").alias("student_id"))


def status_badges(students: DataFrame, documents: DataFrame) -> DataFrame:
    """Badge and row count for every stored student and document status."""
    s = (students.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
         .select(F.lit("student").alias("kind"), "status",
                 student_badge(F.col("status")).alias("badge"), "count"))
    d = (documents.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
         .select(F.lit("document").alias("kind"), "status",
                 document_badge(F.col("status")).alias("badge"), "count"))
    return s.unionByName(d)


def login_user_resolution(log: DataFrame, admins: DataFrame, students: DataFrame) -> DataFrame:
    """Sign-in names resolved to an administrator first, else a student, else unknown.

    Attempts are deduplicated by request id before counting; both user tables
    are reduced to one row per email before the lookup joins.
    """
    attempts = (log.where((F.col("path") == "/login") & F.col("username").isNotNull())
                .groupBy("username", "id").agg(F.min("success").alias("success")))
    per_name = attempts.groupBy("username").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"))
    admin = (admins.groupBy(F.col("email").alias("username"))
             .agg(F.min(F.struct("id", "name")).alias("a")))
    student = (students.groupBy(F.col("email").alias("username"))
               .agg(F.min(F.struct("id", "name")).alias("s")))
    joined = per_name.join(admin, "username", "left").join(student, "username", "left")
    return joined.select(
        "username",
        F.when(F.col("a").isNotNull(), "admin").when(F.col("s").isNotNull(), "student")
        .otherwise("unknown").alias("user_type"),
        F.coalesce(F.col("a.id"), F.col("s.id")).alias("user_id"),
        F.coalesce(F.col("a.name"), F.col("s.name")).alias("user_name"),
        "attempts", "failures")


def reviewer_workload(decisions: DataFrame, documents: DataFrame, admins: DataFrame) -> DataFrame:
    """Per reviewer: decisions (redelivered copies once), verdict mix, documents touched,
    mean hours from upload to decision, and the first and last decision time.

    Decisions are aggregated per reviewer with partial aggregation, so a
    reviewer who makes most decisions does not funnel rows into one task;
    reviewers missing from the administrators table keep null name and role.
    """
    decs = decisions.dropDuplicates(["seq"])
    uploads = documents.select(F.col("id").alias("document_id"), "uploaded_at")
    hours = F.timestamp_diff("MICROSECOND", F.col("uploaded_at"), F.col("decided_at")) / 3.6e9
    per = (decs.join(uploads, "document_id", "left").groupBy("admin_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("status") == "verified").alias("verified"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_distinct("document_id").alias("documents"),
        F.avg(hours).alias("avg_hours_to_decision"),
        F.min("decided_at").alias("first_decision"),
        F.max("decided_at").alias("last_decision")))
    staff = admins.select(F.col("id").alias("admin_id"), "name", "role")
    return per.join(staff, "admin_id", "left").select(
        "admin_id", "name", "role", "decisions", "verified", "rejected",
        (F.col("verified") / F.col("decisions")).alias("verified_share"), "documents",
        "avg_hours_to_decision", "first_decision", "last_decision")
