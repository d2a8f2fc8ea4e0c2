"""Fair distribution of waiting support tickets among the staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.sequencing import rank_within_key

UNFINISHED = ("open", "in_progress")
#: Priorities in the order in which tickets are given out; others come last.
PRIORITIES = ("urgent", "high", "medium", "low")


def assign_waiting(tickets: DataFrame, administrators: DataFrame) -> DataFrame:
    """``ticket_id, category, priority, assigned_to`` of each unfinished ticket that no administrator has.

    Within a category, tickets are given out by priority, then age, then id,
    each to the administrator with the fewest unfinished tickets of that
    category (ties: the lowest id). The outcome follows from a ticket's place
    in line, so tickets are not handed out one after another: the least busy
    administrators take turns until they have as many as the next one, who then
    joins them. Without administrators ``assigned_to`` is null.
    """
    staff = administrators.select(F.col("id").alias("holder")).distinct()
    unfinished = tickets.where(F.col("status").isin(*UNFINISHED)).join(staff, F.col("assigned_to") == F.col("holder"), "left")
    priority = F.coalesce("priority", F.lit("medium"))
    place = F.array_position(F.lit(list(PRIORITIES)), priority)
    urgency = F.when(place > 0, place).otherwise(len(PRIORITIES) + 1).cast("int")
    waiting = unfinished.where("holder is null").select("id", "category", "priority", "created_at", urgency.alias("urgency"))
    line = F.to_json(F.struct("category", "urgency"))
    ranked = rank_within_key(waiting.withColumn("line", line), "line", "created_at", "id", dtype="long")

    # From here on tables have a row per category, priority or administrator.
    before = Window.partitionBy("category").orderBy("urgency").rowsBetween(Window.unboundedPreceding, -1)
    lines = waiting.groupBy("category", "urgency").count().select(
        line.alias("line"), F.col("category").alias("line_category"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    loads = unfinished.where("holder is not null").groupBy("category", "holder").count()
    held = loads.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("holder", "count"))).alias("held"))
    turns = (lines.join(held, F.col("line_category").eqNullSafe(F.col("category")), "left")
             .withColumn("staff", staff.agg(F.collect_list("holder")).scalar())
             .select("line", "ahead", _turns(F.col("staff"), F.col("held")).alias("turns")))
    number = F.col("ahead") + F.col("rank") - 1
    turn = F.try_element_at(F.filter("turns", lambda t: t["given"] <= number), F.lit(-1))
    return ranked.join(turns, "line").withColumn("number", number).withColumn("turn", turn).select(
        F.col("id").alias("ticket_id"), "category", "priority",
        F.expr("get(turn.team, int((number - turn.given) % size(turn.team)))").alias("assigned_to"))


def _turns(staff: Column, held: Column) -> Column:
    """Who takes turns, after how many tickets ``given``, when the staff start with the tickets ``held``."""
    desk = F.sort_array(F.transform(staff, lambda a: F.struct(
        F.coalesce(F.try_element_at(held, a), F.lit(0)).cast("long").alias("load"), a.alias("id"))))
    teams = F.transform(desk, lambda last, i: F.struct(last["load"].alias("load"), F.slice(desk, F.lit(1), i + 1).alias("team")))
    return F.transform(teams, lambda t: F.struct(
        F.aggregate(t["team"], F.lit(0).cast("long"), lambda n, a: n + t["load"] - a["load"]).alias("given"),
        F.sort_array(t["team"]["id"]).alias("team")))
