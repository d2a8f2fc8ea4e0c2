"""People who are in the registry more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.formats import valid_email, valid_phone
from campusflow.operators.components import groups_by_shared_keys
from campusflow.sources.store import RunOutputs

#: Leading and trailing white space of any script.
PADDING = r"(?U)^\s+|\s+\z"
SOURCES = ("student", "registration")


def contact_keys(email: Column, phone: Column) -> Column:
    """What two records of one person share: the email in lower case, the phone number without its plus sign.

    Addresses and numbers that break the format rules say nothing and are left out.
    """
    email, phone = F.regexp_replace(email, PADDING, ""), F.regexp_replace(phone, PADDING, "")
    return F.array_compact(F.array(
        F.when(valid_email(email), F.concat(F.lit("email "), F.lower(email))),
        F.when(valid_phone(phone), F.concat(F.lit("phone "), F.regexp_replace(phone, r"^\+", "")))))


def duplicate_applicants(students: DataFrame, registrations: DataFrame, out: RunOutputs) -> DataFrame:
    """Students and sign-ups that belong to one person, by email or phone, directly or through others.

    Returns ``source, record_id`` of every record in a group of two or more,
    the group's lead (its student of lowest id, or else its sign-up of lowest
    seq) and its size. Redelivered sign-ups (same seq) are one record.
    """
    def record(rows: DataFrame, source: int, key: str) -> DataFrame:
        # the lead is the smallest id of a group: students come before sign-ups
        return rows.select(F.struct(F.lit(source).alias("source"), F.col(key).alias("record")).alias("id"),
                           contact_keys(F.col("email"), F.col("phone")).alias("keys"))

    records = record(students, 0, "id").union(record(registrations.dropDuplicates(["seq"]), 1, "seq"))
    groups = groups_by_shared_keys(records, "keys", out)
    name = lambda source: F.when(source == 0, SOURCES[0]).otherwise(SOURCES[1])
    return groups.select(name(F.col("id.source")).alias("source"), F.col("id.record").alias("record_id"),
                         name(F.col("component.source")).alias("lead_source"),
                         F.col("component.record").alias("lead_id"), F.col("size").alias("group_size"))
