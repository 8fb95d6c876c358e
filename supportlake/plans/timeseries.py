"""Time series over the daily support fact: rolling breach rate, weekly
rollup, volume anomalies, and calendar coverage gaps.

The daily fact has one row per calendar date, so its windows run over a
bounded number of rows; ranges are in calendar days, so a missing date
shortens a window rather than shifting it.  A row without a date has an
empty window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rolling_breach_rate(daily: DataFrame, days: int = 7) -> DataFrame:
    """Breaches over tickets created in the ``days`` calendar days ending on
    each date."""
    frame = Window.orderBy(_day_number("support_date")).rangeBetween(-(days - 1), 0)
    dated = F.col("support_date").isNotNull()
    rolled = daily.select(
        "support_date",
        F.when(dated, F.sum("sla_breach_count").over(frame)).otherwise(0).cast("long").alias("breaches_7d"),
        F.when(dated, F.sum("tickets_created").over(frame)).otherwise(0).cast("long").alias("created_7d"),
    )
    return rolled.withColumn("breach_rate_7d", F.try_divide(
        F.col("breaches_7d").cast("double"), F.when(F.col("created_7d") != 0, F.col("created_7d").cast("double"))))


def support_weekly_rollup(daily: DataFrame) -> DataFrame:
    """Weeks starting on Monday: days present, summed counts, and the open
    backlog on the latest date of the week."""
    week = F.date_sub(F.col("support_date"), F.weekday("support_date"))
    return daily.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.sum("tickets_created").cast("long").alias("tickets_created"),
        F.sum("tickets_resolved").cast("long").alias("tickets_resolved"),
        F.sum("sla_breach_count").cast("long").alias("sla_breach_count"),
        F.max_by("open_backlog", "support_date").alias("end_backlog"),
    )


def daily_volume_anomalies(daily: DataFrame, history_days: int = 28, min_history: int = 14,
                           threshold: float = 3.0) -> DataFrame:
    """Z-score of each day's created tickets against the previous
    ``history_days`` calendar days (population standard deviation)."""
    frame = Window.orderBy(_day_number("support_date")).rangeBetween(-history_days, -1)
    x = F.col("tickets_created").cast("double")
    dated = F.col("support_date").isNotNull()
    stats = daily.select(
        "support_date", "tickets_created",
        F.when(dated, F.count(x).over(frame)).otherwise(0).alias("history_days"),
        F.when(dated, F.avg(x).over(frame)).alias("baseline_mean"),
        F.when(dated, F.stddev_pop(x).over(frame)).alias("baseline_std"),
    )
    usable = (F.col("history_days") >= min_history) & (F.col("baseline_std") != 0)
    z = F.when(usable, (x - F.col("baseline_mean")) / F.col("baseline_std"))
    return stats.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)))


def calendar_coverage_gaps(calendar_clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Dates the calendar lacks between its first and last date, and ticket
    creation dates outside it, with tickets created on each."""
    dates = calendar_clean.select("calendar_date").where(F.col("calendar_date").isNotNull())
    first_day = dates.select(F.min("calendar_date")).scalar()
    last_day = dates.select(F.max("calendar_date")).scalar()
    span = dates.limit(1).select(F.explode(F.sequence(first_day, last_day)).alias("missing_date"))
    created = fact.where(F.col("created_date").isNotNull()).groupBy(
        F.col("created_date").alias("missing_date")).agg(F.count("ticket_id").alias("tickets_created"))
    candidates = span.unionByName(created.select("missing_date")).distinct()
    missing = candidates.join(dates, F.col("missing_date") == F.col("calendar_date"), "left_anti")
    return missing.join(created, "missing_date", "left").select(
        "missing_date",
        F.coalesce(F.col("tickets_created"), F.lit(0)).cast("long").alias("tickets_created"),
        F.col("missing_date").between(first_day, last_day).alias("inside_range"),
    )


def restatements(runs: list[DataFrame]) -> DataFrame:
    """The daily facts of successive runs (``run_batch_id`` and the fact's
    columns) with ``restated``: whether a count differs from what the run
    before had published for the date."""
    counts = F.struct("tickets_created", "tickets_resolved", "open_backlog", "sla_breach_count")
    numbered = [run.withColumn("_run", F.lit(i)) for i, run in enumerate(runs)]
    date = Window.partitionBy("support_date").orderBy("_run")
    follows = F.lag("_run").over(date) == F.col("_run") - 1
    restated = F.coalesce(follows & ~F.lag(counts).over(date).eqNullSafe(counts), F.lit(False))
    return reduce(DataFrame.unionByName, numbered).withColumn("restated", restated).drop("_run")
