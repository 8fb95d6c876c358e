"""Backlog drill-downs: which tickets are open at the end of each calendar
date, and the open backlog per department and per agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.operators.intervals import explode_open_days, open_counts
from supportlake.operators.joins import lookup


def open_ticket_days(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Every (calendar date, ticket) with the ticket open at the day's end.
    Per date the row count equals the daily fact's open backlog."""
    tickets = fact.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", "department_id", "agent_id", "created_date", "resolved_date")
    days = explode_open_days(tickets, dim_calendar)
    return days.select("calendar_date", "ticket_id", "department_id", "agent_id")


def department_backlog_daily(fact: DataFrame, dim_calendar: DataFrame,
                             dim_departments: DataFrame) -> DataFrame:
    """Open tickets and open breached tickets per calendar date and per
    department of the fact (NULL one group), zeros included."""
    tickets = fact.select(
        "department_id", "created_date", "resolved_date",
        (F.col("sla_breached_flag") == 1).cast("int").alias("_breached"),
        F.col("ticket_id").isNotNull().alias("_has_id"))
    counts = open_counts(tickets, dim_calendar, ["department_id"], {"open_breached": "_breached"},
                         counted="_has_id")
    names = dim_departments.where(F.col("department_id").isNotNull()).select(
        F.col("department_id").alias("_d_id"), "department_name")
    joined = lookup(counts, names, F.col("department_id") == F.col("_d_id"))
    return joined.select("calendar_date", "department_id", "department_name",
                         F.col("open_rows").alias("open_backlog"), "open_breached")


def agent_backlog_daily(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Per calendar date and agent (NULL one group) holding any open ticket:
    how many are open and the oldest creation time among them.

    Tickets with the same agent and days are counted before they are expanded
    by date, so what is expanded grows with agents and days, not tickets.  An
    agent's counts are brought together first: each task then sums the dates of
    its own agents only."""
    spans = fact.where(F.col("ticket_id").isNotNull()).groupBy("agent_id", "created_date", "resolved_date").agg(
        F.count(F.lit(1)).alias("_tickets"), F.min("created_at").alias("_oldest"))
    return explode_open_days(spans.repartition("agent_id"), dim_calendar).groupBy("calendar_date", "agent_id").agg(
        F.sum("_tickets").alias("open_tickets"), F.min("_oldest").alias("oldest_created_at"))
