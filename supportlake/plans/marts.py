"""Marts: three dimensions, the ticket fact and the daily support fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlake import schemas
from supportlake.functions import mean_of, to_day
from supportlake.sources.tables import conform


def dim_agents(agents_clean: DataFrame) -> DataFrame:
    """Clean agents without audit columns."""
    return conform(agents_clean, schemas.DIM_AGENTS)


def dim_departments(departments_clean: DataFrame) -> DataFrame:
    """Department id, name and SLA hours."""
    return conform(departments_clean, schemas.DIM_DEPARTMENTS)


def dim_calendar(calendar_clean: DataFrame) -> DataFrame:
    """One row per supplied date with flags and date parts."""
    return conform(calendar_clean, schemas.DIM_CALENDAR)


def survey_per_ticket(surveys_clean: DataFrame) -> DataFrame:
    """Per ticket, the greatest rating and, independently, the greatest
    sentiment text (binary order, so UNKNOWN beats POSITIVE)."""
    return (
        surveys_clean.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.max("customer_rating").alias("customer_rating"),
             F.max("feedback_sentiment").alias("feedback_sentiment"))
    )


def fact_tickets(tickets_clean: DataFrame, surveys_clean: DataFrame) -> DataFrame:
    """One row per clean ticket with its creation and resolution dates and
    its survey maxima; surveys for unknown tickets drop out and a NULL id
    matches no survey."""
    dated = tickets_clean.withColumns({
        "created_date": to_day(F.col("created_at")),
        "resolved_date": to_day(F.col("resolved_at")),
    })
    joined = dated.join(survey_per_ticket(surveys_clean), "ticket_id", "left")
    return conform(joined, schemas.FACT_TICKETS)


def _daily_events(fact: DataFrame) -> DataFrame:
    """Each ticket as a creation event and a resolution event.

    ``delta`` is +1 on the creation date and -1 on the resolution date of a
    ticket that is ever open at a day's end (it has an id, a creation date,
    and no resolution on or before its creation date).  Measures ride on the
    creation event only.
    """
    has_id = F.col("ticket_id").isNotNull()
    ever_open = (has_id & F.col("created_date").isNotNull()
                 & (F.col("resolved_date").isNull() | (F.col("resolved_date") > F.col("created_date"))))
    minutes = schemas.MINUTES
    created = F.struct(
        F.col("created_date").alias("d"),
        has_id.cast("long").alias("created"),
        F.lit(0).cast("long").alias("resolved"),
        ever_open.cast("long").alias("delta"),
        F.col("sla_breached_flag").cast("long").alias("breach"),
        F.col("first_response_minutes").alias("response"),
        F.col("resolution_minutes").alias("resolution"),
        F.col("customer_rating").alias("rating"),
    )
    resolved = F.struct(
        F.col("resolved_date").alias("d"),
        F.lit(0).cast("long").alias("created"),
        has_id.cast("long").alias("resolved"),
        (-(ever_open & F.col("resolved_date").isNotNull()).cast("long")).alias("delta"),
        F.lit(None).cast("long").alias("breach"),
        F.lit(None).cast(minutes).alias("response"),
        F.lit(None).cast(minutes).alias("resolution"),
        F.lit(None).cast(T.IntegerType()).alias("rating"),
    )
    return (
        fact.select(F.explode(F.array(created, resolved)).alias("e"))
        .select("e.*")
        .where(F.col("d").isNotNull())
        .withColumn("in_calendar", F.lit(False))
    )


def fct_support_daily(dim_calendar_df: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per calendar date: tickets created, resolved and open at the
    day's end, mean response and resolution minutes, breaches and mean
    rating.  Every measure belongs to the creation date.

    The backlog is a sweep: per-date sums of +1/-1 events and a running total
    over dates.  The fact is scanned once, the shuffle carries partial sums
    per date, and the only unpartitioned window sees one row per date.
    Tickets created before the calendar's first date carry in.
    """
    markers = dim_calendar_df.select(
        F.col("calendar_date").alias("d"),
        *[F.lit(0).cast("long").alias(c) for c in ("created", "resolved", "delta")],
        F.lit(None).cast("long").alias("breach"),
        F.lit(None).cast(schemas.MINUTES).alias("response"),
        F.lit(None).cast(schemas.MINUTES).alias("resolution"),
        F.lit(None).cast(T.IntegerType()).alias("rating"),
        F.lit(True).alias("in_calendar"),
    )
    per_day = (
        _daily_events(fact).unionByName(markers)
        .groupBy("d")
        .agg(
            F.sum("created").alias("tickets_created"),
            F.sum("resolved").alias("tickets_resolved"),
            F.sum("delta").alias("delta"),
            mean_of(F.col("response")).alias("avg_first_response_minutes"),
            mean_of(F.col("resolution")).alias("avg_resolution_minutes"),
            F.coalesce(F.sum("breach"), F.lit(0)).cast("long").alias("sla_breach_count"),
            mean_of(F.col("rating")).alias("avg_customer_rating"),
            F.max("in_calendar").alias("in_calendar"),
        )
    )
    running = Window.orderBy(F.col("d").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    daily = (
        per_day.withColumn("open_backlog", F.sum("delta").over(running))
        .where(F.col("in_calendar"))
        .withColumnRenamed("d", "support_date")
    )
    return conform(daily, schemas.FCT_SUPPORT_DAILY).orderBy(F.col("support_date").asc_nulls_last())
