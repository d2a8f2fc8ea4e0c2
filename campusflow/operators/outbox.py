"""Message preparation: outbox rows for mail and push notifications.

Nothing is sent. Each job produces rows for an outbox table, which a
delivery service outside Spark drains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard bulk templates by exact name: subject and body with {{ key }} slots.
STANDARD_TEMPLATES = {
    "Welcome": ("Welcome to the registry",
                "Dear {{ name }}, your student account is ready. Sign in to complete your profile."),
    "Reminder": ("Documents pending",
                 "Dear {{ name }}, please upload your pending documents before the deadline."),
    "Announcement": ("Programme news",
                     "Dear {{ name }}, there is news about your programme. See the portal."),
}


def fill_placeholders(template: Column, data: Column) -> Column:
    """Replace each ``{{ key }}`` (or ``{{key}}``) in ``template`` with ``data[key]``.

    ``data`` is a map of strings; placeholders without a key stay as typed,
    and a null value fills in as an empty string. The template is read once,
    so a value that looks like a placeholder is plain text.
    """
    slot = r"^\{\{ ?([^{}]*?) ?\}\}"

    def fill(part: Column) -> Column:
        key = F.regexp_extract(part, slot, 1)
        known = part.rlike(slot) & F.coalesce(F.map_contains_key(data, key), F.lit(False))
        after = F.substr(part, F.char_length(F.regexp_extract(part, slot, 0)) + 1)
        return F.when(known, F.concat(F.coalesce(F.try_element_at(data, key), F.lit("")), after)).otherwise(part)

    return F.array_join(F.transform(F.split(template, r"(?=\{\{)"), fill), "")


def mail_merge(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Fill named templates from each row's ``data`` map.

    ``rows`` has ``template_name`` and ``data``; ``templates`` has
    ``template_name``, ``subject`` and ``body``. An unknown name gives empty text.
    """
    joined = rows.join(templates.select("template_name", F.col("subject").alias("_s"),
                                        F.col("body").alias("_b")), "template_name", "left")
    return joined.select(
        *rows.columns,
        fill_placeholders(F.coalesce("_s", F.lit("")), F.col("data")).alias("subject"),
        fill_placeholders(F.coalesce("_b", F.lit("")), F.col("data")).alias("body"))


def standard_templates(spark) -> DataFrame:
    rows = [(name, subject, body) for name, (subject, body) in STANDARD_TEMPLATES.items()]
    return spark.createDataFrame(rows, "template_name string, subject string, body string")


def bulk_mail(audience: DataFrame, students: DataFrame, template_name: str = "Reminder") -> DataFrame:
    """One pending outbox row per audience student from a standard template (exact name)."""
    subject, body = STANDARD_TEMPLATES.get(template_name, ("", ""))
    people = audience.join(students.select(F.col("id").alias("student_id"), "name"),
                           "student_id", "left")
    data = F.create_map(F.lit("name"), F.coalesce("name", F.lit("")))
    return people.select(
        "student_id", F.col("email").alias("recipient"), F.lit(template_name).alias("template"),
        F.lit("pending").alias("status"),
        fill_placeholders(F.lit(subject), data).alias("subject"),
        fill_placeholders(F.lit(body), data).alias("body"))


def welcome_messages(outcomes: DataFrame) -> DataFrame:
    """Welcome rows for accepted registrations; the body names the person, programme and level."""
    ok = outcomes.where(F.col("outcome") == "accepted")
    return ok.select(
        "seq", "student_id", F.col("email").alias("recipient"), "name", "programme", "level",
        F.lit("welcome").alias("template"), F.lit("pending").alias("status"),
        F.lit("Welcome to your programme").alias("subject"),
        F.concat(F.lit("Dear "), F.col("name"), F.lit(", welcome to "), F.col("programme"),
                 F.lit(" at level "), F.col("level"),
                 F.lit(". Your registration is complete.")).alias("body"))


def review_notices(checked: DataFrame, students: DataFrame) -> DataFrame:
    """One notice per valid review decision, addressed to the document's student."""
    valid = checked.where(F.col("reason").isNull())
    people = students.select(F.col("id").alias("student_id"), F.col("email").alias("recipient"))
    feedback = F.when(F.coalesce(F.col("feedback"), F.lit("")) != "",
                      F.concat(F.lit(" Feedback: "), F.col("feedback"))).otherwise(F.lit(""))
    return valid.join(people, "student_id", "left").select(
        "seq", "student_id", "recipient",
        F.concat(F.lit("document_"), F.col("status")).alias("template"),
        "document_type", "feedback",
        F.concat(F.lit("Your document was "), F.col("status")).alias("subject"),
        F.concat(F.lit("Your "), F.coalesce("document_type", F.lit("document")),
                 F.lit(" has been "), F.col("status"), F.lit("."), feedback).alias("body"))


def campaign_recipients(campaigns: DataFrame) -> DataFrame:
    """Check a campaign's four required fields; one row per recipient of a complete campaign.

    Incomplete campaigns give one row with ``valid`` false and the missing
    fields listed, so nothing is silently dropped.
    """
    required = ["subject", "template_name", "recipients", "template_data"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    checked = campaigns.select("*", missing.alias("missing_fields"))
    ok = F.size("missing_fields") == 0
    return checked.select(
        "campaign_id", "subject", "template_name", ok.alias("valid"), "missing_fields",
        F.explode_outer(F.when(ok, F.col("recipients"))).alias("recipient"))


def device_tokens(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Registered tokens of the given users (a semi join keeps device rows only)."""
    return devices.join(users.select("user_id"), "user_id", "left_semi").select(
        "user_id", "device_token", "platform")


def push_payloads(notifications: DataFrame, devices: DataFrame) -> DataFrame:
    """Payload per (notification, user): title, body, data as JSON, the user's tokens.

    Priority is high only for urgent notifications. A user with no device
    gets ``error`` = 'no_devices' and no tokens. Tokens are gathered per user,
    whose device count is small.
    """
    tokens = devices.groupBy("user_id").agg(F.sort_array(F.collect_set("device_token"))
                                            .alias("tokens"))
    joined = notifications.join(tokens, "user_id", "left")
    return joined.select(
        "notification_id", "user_id", "title", "body",
        F.to_json(F.col("data")).alias("data"),
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
        F.when(F.col("notification_type") == "urgent", "high").otherwise("normal").alias("priority"),
        F.when(F.col("tokens").isNull(), F.lit("no_devices")).alias("error"))


def delivery_tally(deliveries: DataFrame) -> DataFrame:
    """Per campaign: total, successful and failed deliveries."""
    return deliveries.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("delivered") == F.lit(True)).alias("success"),
        F.count_if(F.col("delivered") == F.lit(False)).alias("failed"))
