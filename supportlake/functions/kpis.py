"""The service KPIs shared by the per-department, agent, team and other reports.

``tickets`` and ``resolved_tickets`` count non-NULL ticket ids; the ticket fact
holds each id once, so a plain count equals a distinct count and keeps the
aggregation partial (map-side combinable) even for hot groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COLUMNS = (
    "tickets", "resolved_tickets", "avg_first_response_minutes", "avg_resolution_minutes",
    "sla_breach_count", "sla_breach_rate", "avg_customer_rating",
)


def mean_of(c: Column) -> Column:
    """Mean of the non-NULL values as a double, NULL when there are none.
    Summing decimals exactly and dividing once keeps every digit."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def kpi_aggregates() -> list[Column]:
    """Aggregate columns over ticket fact rows, in ``KPI_COLUMNS`` order."""
    breaches = F.coalesce(F.sum("sla_breached_flag").cast("long"), F.lit(0).cast("long"))
    return [
        F.count("ticket_id").alias("tickets"),
        F.count(F.when(F.col("resolved_at").isNotNull(), F.col("ticket_id"))).alias("resolved_tickets"),
        mean_of(F.col("first_response_minutes")).alias("avg_first_response_minutes"),
        mean_of(F.col("resolution_minutes")).alias("avg_resolution_minutes"),
        breaches.alias("sla_breach_count"),
        F.try_divide(breaches.cast("double"), F.count(F.lit(1)).cast("double")).alias("sla_breach_rate"),
        mean_of(F.col("customer_rating")).alias("avg_customer_rating"),
    ]


# Re-aggregable parts of the KPIs: sums and counts that add up across any
# grouping, so a report can aggregate per key first, join the (much smaller)
# result to a dimension, and roll it up.
PARTIAL_COLUMNS = (
    "_tickets", "_resolved", "_response_sum", "_response_n", "_resolution_sum",
    "_resolution_n", "_breaches", "_rows", "_rating_sum", "_rating_n",
)


def kpi_partials() -> list[Column]:
    """Partial KPI aggregates over ticket fact rows."""
    return [
        F.count("ticket_id").alias("_tickets"),
        F.count(F.when(F.col("resolved_at").isNotNull(), F.col("ticket_id"))).alias("_resolved"),
        F.sum("first_response_minutes").alias("_response_sum"),
        F.count("first_response_minutes").alias("_response_n"),
        F.sum("resolution_minutes").alias("_resolution_sum"),
        F.count("resolution_minutes").alias("_resolution_n"),
        F.sum(F.col("sla_breached_flag").cast("long")).alias("_breaches"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("customer_rating").cast("long")).alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
    ]


def kpis_from_partials() -> list[Column]:
    """The KPI columns from summed partials, in ``KPI_COLUMNS`` order."""
    def ratio(num: str, den: str) -> Column:
        return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))

    breaches = F.coalesce(F.sum("_breaches"), F.lit(0)).cast("long")
    return [
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("long").alias("tickets"),
        F.coalesce(F.sum("_resolved"), F.lit(0)).cast("long").alias("resolved_tickets"),
        ratio("_response_sum", "_response_n").alias("avg_first_response_minutes"),
        ratio("_resolution_sum", "_resolution_n").alias("avg_resolution_minutes"),
        breaches.alias("sla_breach_count"),
        F.try_divide(breaches.cast("double"), F.sum("_rows").cast("double")).alias("sla_breach_rate"),
        ratio("_rating_sum", "_rating_n").alias("avg_customer_rating"),
    ]
