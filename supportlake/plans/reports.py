"""Service reports over the ticket fact: KPIs by department, agent, team,
tenure, calendar day type and customer, satisfaction and channel mixes.

Where a report needs a dimension attribute, tickets are first aggregated per
join key (map-side combined, so a hot agent or customer costs one partial row
per task), the small per-key result is joined to the dimension, and the
partials are rolled up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import (
    KPI_COLUMNS,
    elapsed_micros,
    kpi_aggregates,
    kpi_partials,
    kpis_from_partials,
    mean_of,
    normalize_code,
    ntz_literal,
)
from supportlake.functions.time import MICROS_PER_HOUR
from supportlake.operators.joins import lookup


def _share(count: Column, total: Column) -> Column:
    return F.try_divide(count.cast("double"), total.cast("double"))


def sla_by_department(fact: DataFrame, dim_departments: DataFrame) -> DataFrame:
    """KPIs per department id (NULL one group), with the department's name
    and SLA hours when the id exists in the dimension."""
    per_dept = fact.groupBy("department_id").agg(*kpi_aggregates())
    dims = dim_departments.where(F.col("department_id").isNotNull()).select(
        F.col("department_id").alias("_d_id"), "department_name", "sla_hours")
    joined = lookup(per_dept, dims, F.col("department_id") == F.col("_d_id"))
    return joined.select("department_id", "department_name", "sla_hours", *KPI_COLUMNS)


def agent_performance(fact: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """KPIs per agent id (NULL one group) with the agent's name and team."""
    per_agent = fact.groupBy("agent_id").agg(*kpi_aggregates())
    dims = dim_agents.where(F.col("agent_id").isNotNull()).select(
        F.col("agent_id").alias("_a_id"), "agent_name", "team_name")
    joined = lookup(per_agent, dims, F.col("agent_id") == F.col("_a_id"))
    return joined.select("agent_id", "agent_name", "team_name", *KPI_COLUMNS)


def _per_agent_with(fact: DataFrame, dim_agents: DataFrame, *attributes: str) -> DataFrame:
    """KPI partials per agent id, joined to agent attributes by exact id."""
    per_agent = fact.groupBy("agent_id").agg(*kpi_partials())
    dims = dim_agents.where(F.col("agent_id").isNotNull()).select(
        F.col("agent_id").alias("_a_id"), *attributes)
    return lookup(per_agent, dims, F.col("agent_id") == F.col("_a_id"))


def team_performance(fact: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """KPIs per team; tickets with NULL or unknown agents form the NULL team.
    ``agents`` counts distinct agent ids among the team's tickets."""
    per_agent = _per_agent_with(fact, dim_agents, "team_name")
    return per_agent.groupBy("team_name").agg(
        F.count("agent_id").alias("agents"), *kpis_from_partials()
    ).select("team_name", "agents", *KPI_COLUMNS)


def agent_tenure_kpis(fact: DataFrame, dim_agents: DataFrame, as_of_date: str = "2025-11-01") -> DataFrame:
    """KPIs per tenure band of the ticket's agent at ``as_of_date``:
    under a year, one to three years, three years or more, or unknown (no
    matching agent, no hire date, or hired after the date)."""
    per_agent = _per_agent_with(fact, dim_agents, "hire_date")
    days = F.datediff(F.lit(as_of_date).cast("date"), F.col("hire_date"))
    band = (F.when(F.col("hire_date").isNull() | (days < 0), "unknown")
            .when(days < 365, "under_1y").when(days < 1095, "1_3y").otherwise("3y_plus"))
    return per_agent.withColumn("tenure_band", band).groupBy("tenure_band").agg(
        *kpis_from_partials()).select("tenure_band", *KPI_COLUMNS)


def business_day_patterns(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """KPIs for tickets created on business days, other days, and dates the
    calendar lacks (NULL flag); ``day_count`` counts distinct creation dates."""
    per_day = fact.groupBy("created_date").agg(*kpi_partials())
    flags = dim_calendar.where(F.col("calendar_date").isNotNull()).select(
        F.col("calendar_date").alias("_c_date"), "business_day_flag")
    joined = lookup(per_day, flags, F.col("created_date") == F.col("_c_date"))
    return joined.groupBy("business_day_flag").agg(
        F.count("created_date").alias("day_count"), *kpis_from_partials()
    ).select("business_day_flag", "day_count", *KPI_COLUMNS)


def response_time_summary(fact: DataFrame) -> DataFrame:
    """The KPIs of all tickets, in one row."""
    return fact.agg(*kpi_aggregates())


def csat_breakdown(fact: DataFrame) -> DataFrame:
    """Rated tickets per sentiment, their share of all rated tickets and the
    mean rating.  The total is summed over the sentiments' few rows, so the
    fact is read once."""
    rated = fact.where(F.col("customer_rating").isNotNull())
    per = rated.groupBy("feedback_sentiment").agg(
        F.count(F.lit(1)).alias("rated_tickets"),
        F.avg("customer_rating").alias("avg_rating"),
    )
    total = F.sum("rated_tickets").over(Window.partitionBy(F.lit(0)))
    return per.select("feedback_sentiment", "rated_tickets",
                      _share(F.col("rated_tickets"), total).alias("share"), "avg_rating")


def channel_issue_distribution(fact: DataFrame) -> DataFrame:
    """Ticket rows by channel and issue type, by each alone, and overall,
    with their share of all rows.  Values are used as stored; the grouping
    level tells an ungrouped column from a NULL value, and the cube's own
    total row gives the total."""
    cube = fact.cube("channel", "issue_type").agg(
        F.count(F.lit(1)).alias("tickets"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "by_channel_issue").when(F.col("_gid") == 1, "by_channel")
             .when(F.col("_gid") == 2, "by_issue").otherwise("total"))
    total = F.max(F.when(F.col("_gid") == 3, F.col("tickets"))).over(Window.partitionBy(F.lit(0)))
    return cube.select(level.alias("grouping_level"), "channel", "issue_type", "tickets",
                       _share(F.col("tickets"), total).alias("share"))


def customer_ticket_summary(fact: DataFrame) -> DataFrame:
    """Per customer (NULL one group): tickets, open tickets, breaches, mean
    rating and first and last creation times.  Partial aggregation keeps a
    customer holding a large share of tickets from loading one task."""
    return fact.where(F.col("ticket_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("resolved_at").isNull(), F.lit(1))).alias("open_tickets"),
        F.coalesce(F.sum(F.col("sla_breached_flag").cast("long")), F.lit(0)).alias("sla_breach_count"),
        F.avg("customer_rating").alias("avg_customer_rating"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def survey_response_rate(fact: DataFrame) -> DataFrame:
    """Share of resolved tickets with a valid survey, per department and
    channel as stored."""
    resolved = fact.where(F.col("ticket_id").isNotNull() & F.col("resolved_at").isNotNull())
    per = resolved.groupBy("department_id", "channel").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count("customer_rating").alias("rated_tickets"),
    )
    return per.withColumn("response_rate", _share(F.col("rated_tickets"), F.col("resolved_tickets")))


def ticket_arrival_heatmap(fact: DataFrame) -> DataFrame:
    """Ticket arrivals by weekday name, hour of day and normalised channel."""
    rows = fact.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy(
        F.date_format(F.col("created_at").cast("date"), "EEEE").alias("day_of_week"),
        F.hour("created_at").cast("int").alias("hour_of_day"),
        normalize_code(F.col("channel")).alias("channel"),
    ).agg(F.count(F.lit(1)).alias("tickets"))


def department_monthly_rollup(fact: DataFrame) -> DataFrame:
    """Ticket KPIs by department and creation month, with a subtotal per
    department and a grand total."""
    rows = fact.where(F.col("created_date").isNotNull()).withColumn(
        "created_month", F.trunc("created_date", "month"))
    rolled = rows.rollup("department_id", "created_month").agg(
        F.grouping_id().alias("_gid"),
        F.count("ticket_id").alias("tickets"),
        F.coalesce(F.sum(F.col("sla_breached_flag").cast("long")), F.lit(0)).alias("breaches"),
        F.count(F.lit(1)).alias("_rows"),
        mean_of(F.col("resolution_minutes")).alias("avg_resolution_minutes"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "department").otherwise("total")
    return rolled.select(level.alias("grouping_level"), "department_id", "created_month", "tickets",
                         "breaches", _share(F.col("breaches"), F.col("_rows")).alias("breach_rate"),
                         "avg_resolution_minutes")


def open_ticket_aging(fact: DataFrame, as_of: str = "2025-11-01 00:00:00") -> DataFrame:
    """Unresolved tickets per department and age bucket at ``as_of``, with
    how many of them are breached.  A ticket created after ``as_of`` falls in
    the youngest bucket."""
    rows = fact.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull()
                      & F.col("resolved_at").isNull())
    age = elapsed_micros(F.col("created_at"), ntz_literal(as_of))
    hours = F.lit(MICROS_PER_HOUR)
    bucket = (F.when(age < 24 * hours, "0-24h").when(age < 72 * hours, "24-72h")
              .when(age < 168 * hours, "3-7d").otherwise("7d+"))
    return rows.groupBy("department_id", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count(F.when(F.col("sla_breached_flag") == 1, F.lit(1))).alias("breached"),
    )


def inactive_agent_assignments(fact: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """Unresolved tickets whose agent is marked inactive (a NULL flag is not
    inactive)."""
    inactive = dim_agents.where(F.col("agent_id").isNotNull() & (F.col("active_flag") == F.lit(False))).select(
        F.col("agent_id").alias("_a_id"), "team_name")
    open_rows = fact.where(F.col("resolved_at").isNull())
    return lookup(open_rows, inactive, F.col("agent_id") == F.col("_a_id"), "inner").select(
        "ticket_id", "agent_id", "team_name", "created_at")


def top_breaching_agents_per_team(fact: DataFrame, dim_agents: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` agents with most breaches in each team (ties by agent id),
    among agents found in the dimension."""
    per_agent = fact.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.coalesce(F.sum(F.col("sla_breached_flag").cast("long")), F.lit(0)).alias("sla_breach_count"),
        F.count("ticket_id").alias("tickets"),
    )
    teams = dim_agents.where(F.col("agent_id").isNotNull()).select(F.col("agent_id").alias("_a_id"), "team_name")
    joined = lookup(per_agent, teams, F.col("agent_id") == F.col("_a_id"), "inner")
    rank = F.row_number().over(
        Window.partitionBy("team_name").orderBy(F.col("sla_breach_count").desc(), F.col("agent_id").asc()))
    return (joined.withColumn("team_rank", rank.cast("int")).where(F.col("team_rank") <= top)
            .select("team_name", "team_rank", "agent_id", "sla_breach_count", "tickets"))


def repeat_contact_customers(fact: DataFrame, within_hours: int = 168) -> DataFrame:
    """Customers raising the same issue type again within ``within_hours``.

    A ticket is a repeat when its predecessor for the same customer and issue
    (ordered by creation time, then ticket id) was created at most
    ``within_hours`` earlier.  Tickets are bucketed by creation time in
    windows of that width and each also copied into the next bucket, so the
    predecessor that matters is always in the ticket's own partition; the
    sort is per customer, issue and bucket, which splits a hot customer."""
    width = within_hours * MICROS_PER_HOUR
    rows = fact.where(F.col("ticket_id").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("issue_type").isNotNull() & F.col("created_at").isNotNull())
    micros = elapsed_micros(ntz_literal("1970-01-01 00:00:00"), F.col("created_at"))
    bucket = F.floor(micros / F.lit(float(width))).cast("long")
    base = rows.select("customer_id", "issue_type", "ticket_id", "created_at", bucket.alias("_bucket"))
    copies = base.withColumn("_own", F.lit(True)).unionByName(
        base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    order = Window.partitionBy("customer_id", "issue_type", "_bucket").orderBy("created_at", "ticket_id")
    previous = F.lag("created_at").over(order)
    marked = copies.withColumn("_gap", elapsed_micros(previous, F.col("created_at"))).where(F.col("_own"))
    per_pair = marked.groupBy("customer_id", "issue_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("_gap") <= width, F.lit(1))).alias("repeat_tickets"),
    )
    return per_pair.where(F.col("repeat_tickets") > 0)
