"""Staging: the five clean tables built from the raw landing tables.

Each raw table keeps its latest version per key (highest ``batch_id``, then
``row_seq``), and is then parsed and normalised.  Validation comes after the
dedup, so a survey whose latest version is invalid disappears even when an
earlier version was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.functions import (
    business_day_flag,
    calendar_parts,
    elapsed_micros,
    normalize_code,
    normalize_team_name,
    ntz_literal,
    rounded_minutes,
    sla_breach_flag,
)
from supportlake.operators.dedup import keep_last
from supportlake.operators.joins import lookup
from supportlake.sources.tables import conform

DEFAULT_AS_OF = "2025-11-01 00:00:00"


def stage_departments(raw_departments: DataFrame) -> DataFrame:
    """Latest version per department (NULL id one group); NULL SLA hours
    become 0 while zero and negative values stay."""
    latest = keep_last(raw_departments, ["department_id"])
    return conform(latest.withColumn("sla_hours", F.coalesce(F.col("sla_hours"), F.lit(0))),
                   schemas.DEPARTMENTS_CLEAN)


def stage_agents(raw_agents: DataFrame) -> DataFrame:
    """Latest version per agent with the team name normalised; inactive
    agents are kept."""
    latest = keep_last(raw_agents, ["agent_id"])
    return conform(latest.withColumn("team_name", normalize_team_name(F.col("team_name"))),
                   schemas.AGENTS_CLEAN)


def stage_surveys(raw_surveys: DataFrame) -> DataFrame:
    """Latest version per survey, then only ratings 1 to 5, then the
    sentiment normalised."""
    latest = keep_last(raw_surveys, ["survey_id"])
    valid = latest.where(F.col("customer_rating").between(1, 5))
    return conform(valid.withColumn("feedback_sentiment", normalize_code(F.col("feedback_sentiment"))),
                   schemas.SURVEYS_CLEAN)


def stage_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Latest version per date, with day name, month, year and the
    business-day flag.  Missing dates stay missing."""
    latest = keep_last(raw_calendar, ["calendar_date"])
    parts = calendar_parts(F.col("calendar_date"))
    enriched = latest.withColumns({
        **parts,
        "business_day_flag": business_day_flag(F.col("is_weekend"), F.col("is_holiday")),
    })
    return conform(enriched, schemas.CALENDAR_CLEAN)


def stage_tickets(raw_tickets: DataFrame, departments_clean: DataFrame,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest version per ticket (NULL ids one group, ids compared exactly),
    codes normalised, the two durations in minutes, the SLA target of the
    ticket's department (NULL matching NULL, 0 when unknown) and the breach
    flag at ``as_of``."""
    latest = keep_last(raw_tickets, ["ticket_id"])
    targets = departments_clean.select(
        F.col("department_id").alias("_sla_department"), F.col("sla_hours").alias("_sla_hours"))
    joined = lookup(latest, targets, F.col("department_id").eqNullSafe(F.col("_sla_department")))
    created, responded, resolved = F.col("created_at"), F.col("first_response_at"), F.col("resolved_at")
    resolution = rounded_minutes(elapsed_micros(created, resolved))
    target = F.coalesce(F.col("_sla_hours"), F.lit(0)).cast("int")
    cleaned = joined.withColumns({
        "priority": normalize_code(F.col("priority")),
        "status": normalize_code(F.col("status")),
        "first_response_minutes": rounded_minutes(elapsed_micros(created, responded)),
        "resolution_minutes": resolution,
        "sla_target_hours": target,
        "sla_breached_flag": sla_breach_flag(created, resolved, resolution, target, ntz_literal(as_of)),
    })
    return conform(cleaned, schemas.TICKETS_CLEAN)


def stage_all(raw, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five staging tables from a ``RawTables``, keyed by table name."""
    departments = stage_departments(raw.departments)
    return {
        "tickets_clean": stage_tickets(raw.tickets, departments, as_of),
        "agents_clean": stage_agents(raw.agents),
        "departments_clean": departments,
        "surveys_clean": stage_surveys(raw.surveys),
        "calendar_clean": stage_calendar(raw.calendar),
    }
