"""Service-quality views built on the ticket histories and the backlog:
reopened tickets, first-contact resolution, business-time SLA and workload
balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import elapsed_micros, ntz_literal
from supportlake.functions.time import MICROS_PER_HOUR
from supportlake.operators.joins import lookup

CLOSED_STATUSES = ("RESOLVED", "CLOSED")
OPEN_STATUSES = ("OPEN", "PENDING", "ON_HOLD")
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def reopened_tickets(history: DataFrame) -> DataFrame:
    """Tickets whose status went back to an open status after a resolved or
    closed period: how often, and the first load in which it happened."""
    order = Window.partitionBy("ticket_id").orderBy("valid_from_batch", "valid_from_seq")
    moves = history.select("ticket_id", "valid_from_batch", F.col("status"),
                           F.lag("status").over(order).alias("_previous"))
    reopen = moves.where(F.col("_previous").isin(*CLOSED_STATUSES) & F.col("status").isin(*OPEN_STATUSES))
    return reopen.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("reopen_count"), F.min("valid_from_batch").alias("first_reopen_batch"))


def first_contact_resolution(fact: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Per department and channel (as stored, NULL one group each): resolved
    tickets, those never handed to another agent, and their share."""
    handed = reassignments.where(F.col("from_agent").isNotNull() & F.col("to_agent").isNotNull())
    moved = handed.select(F.col("ticket_id").alias("_moved")).distinct()
    resolved = fact.where(F.col("ticket_id").isNotNull() & F.col("resolved_at").isNotNull())
    flagged = resolved.join(moved, F.col("ticket_id") == F.col("_moved"), "left").withColumn(
        "_first_contact", F.col("_moved").isNull())
    per = flagged.groupBy("department_id", "channel").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count(F.when(F.col("_first_contact"), F.lit(1))).alias("first_contact_tickets"))
    return per.withColumn("first_contact_rate", F.try_divide(
        F.col("first_contact_tickets").cast("double"), F.col("resolved_tickets").cast("double")))


def business_time_sla(fact: DataFrame, dim_calendar: DataFrame, as_of: str) -> DataFrame:
    """SLA compliance per ticket when the clock runs only on business days.

    The hours follow from the ticket's two ends: Mondays to Fridays between
    them, corrected by the calendar's exceptions (holidays on weekdays, working
    weekends).  The exceptions are one short list, so tickets aren't expanded
    by day.  A ticket that ends before it starts has no hours and no breach.
    """
    def since_monday(ts: Column) -> Column:
        return elapsed_micros(ntz_literal("1970-01-05 00:00:00"), ts)

    def weekday_micros(micros: Column) -> Column:
        in_week = F.pmod(micros, F.lit(7 * MICROS_PER_DAY))
        weeks = ((micros - in_week) / F.lit(7 * MICROS_PER_DAY)).cast("long")
        return weeks * F.lit(5 * MICROS_PER_DAY) + F.least(in_week, F.lit(5 * MICROS_PER_DAY))

    works = F.coalesce("business_day_flag", F.lit(False))
    exceptions = dim_calendar.where(F.col("calendar_date").isNotNull() & (works != (F.weekday("calendar_date") < 5))).agg(
        F.collect_list(F.struct(since_monday(F.col("calendar_date").cast("timestamp_ntz")).alias("day"),
                                F.when(works, F.lit(1)).otherwise(F.lit(-1)).alias("sign")))).scalar()
    spans = fact.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull()).withColumns({
        "_from": since_monday(F.col("created_at")),
        "_to": since_monday(F.coalesce("resolved_at", ntz_literal(as_of))),
        "_exceptions": exceptions})

    def corrected(total: Column, one: Column) -> Column:
        shared = F.least(F.col("_to"), one["day"] + F.lit(MICROS_PER_DAY)) - F.greatest(F.col("_from"), one["day"])
        return total + one["sign"] * F.greatest(shared, F.lit(0))

    weekdays = weekday_micros(F.col("_to")) - weekday_micros(F.col("_from"))
    timed = spans.withColumn("_micros", F.when(F.col("_to") >= F.col("_from"), F.aggregate("_exceptions", weekdays, corrected)))
    late = F.col("_micros") > F.col("sla_target_hours").cast("long") * F.lit(MICROS_PER_HOUR)
    return timed.select("ticket_id", "department_id", "agent_id", (F.col("_micros") / F.lit(float(MICROS_PER_HOUR))).alias("business_hours"),
                        "sla_target_hours", F.when(late, F.lit(1)).otherwise(F.lit(0)).alias("business_breached_flag"), "sla_breached_flag")


def agent_workload_balance(agent_backlog: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """Per team (from the agent dimension; NULL for unknown agents) and
    calendar date: agents holding open tickets, open tickets, the least and
    greatest per agent, and the coefficient of variation (population).  Tickets
    without an agent are nobody's workload."""
    teams = dim_agents.where(F.col("agent_id").isNotNull()).select(F.col("agent_id").alias("_a_id"), "team_name")
    held = agent_backlog.where(F.col("agent_id").isNotNull())
    rows = lookup(held, teams, F.col("agent_id") == F.col("_a_id")).withColumn(
        "_n", F.col("open_tickets").cast("double"))
    per = rows.groupBy("team_name", "calendar_date").agg(
        F.count(F.lit(1)).alias("agents"), F.sum("open_tickets").alias("open_tickets"),
        F.min("open_tickets").alias("min_open"), F.max("open_tickets").alias("max_open"),
        F.avg("_n").alias("_mean"), F.stddev_pop("_n").alias("_std"))
    return per.select("team_name", "calendar_date", "agents", "open_tickets", "min_open", "max_open",
                      F.try_divide(F.col("_std"), F.col("_mean")).alias("open_cv"))
