"""SLA breaches to expect from the tickets that are open at some time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import elapsed_micros, ntz_literal
from supportlake.functions.time import MICROS_PER_HOUR
from supportlake.plans.distributions import resolution_survival


def known_at(fact: DataFrame, at: str) -> DataFrame:
    """The ticket fact as far as it was known at a time: tickets created by then, without later resolutions."""
    seen = fact.where(F.col("ticket_id").isNotNull() & (F.col("created_at") <= ntz_literal(at)))
    return seen.withColumn("resolved_at", F.when(F.col("resolved_at") <= ntz_literal(at), F.col("resolved_at")))


def breach_forecast(fact: DataFrame, survival: DataFrame, at: str, days: int = 7) -> DataFrame:
    """Per department and due date, the tickets that fall due and the breaches
    to expect among them, for ``days`` dates from ``at``.

    ``survival`` has the share of tickets still open after each hour, as
    :func:`resolution_survival` gives it for ``known_at(fact, at)``.  A ticket
    breaches with the share open when it is due, over the share open at its
    present age.  ``actual_breaches`` tells what came of them, as far as
    ``fact`` knows.  Tickets are counted per department, due date and age
    first, so shares are looked up for hours, not tickets.
    """
    start = ntz_literal(at)
    due = F.col("created_at") + F.make_dt_interval(hours=F.col("sla_target_hours"))
    late = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("_due"))
    waiting = fact.where(F.col("ticket_id").isNotNull() & (F.col("created_at") <= start) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > start)))
    groups = (waiting.withColumn("_due", due).where((F.col("_due") >= start) & (F.to_date("_due") < F.date_add(F.to_date(start), days)))
              .groupBy("department_id", F.to_date("_due").alias("due_date"), F.col("sla_target_hours").alias("_target"),
                       F.floor(elapsed_micros(F.col("created_at"), start) / F.lit(float(MICROS_PER_HOUR))).cast("int").alias("_age"))
              .agg(F.count(F.lit(1)).alias("_tickets"), F.count_if(late).alias("_late")))
    # the share after the last whole hour before each age of interest
    ages = groups.select("*", F.posexplode(F.array(F.col("_age") - 1, F.col("_target") - 1)).alias("_which", "age_hours"))
    hours = Window.partitionBy("department_id").orderBy("age_hours", F.col("_tickets").isNotNull())
    looked_up = (ages.unionByName(survival.select("department_id", "age_hours", "open_share"), allowMissingColumns=True)
                 .withColumn("_share", F.coalesce(F.last("open_share", ignorenulls=True).over(hours), F.lit(1.0))).where(F.col("_tickets").isNotNull()))
    share = lambda which: F.max(F.when(F.col("_which") == which, F.col("_share")))
    chances = looked_up.groupBy("department_id", "due_date", "_target", "_age", "_tickets", "_late").agg(F.least(share(1) / share(0), F.lit(1.0)).alias("_chance"))
    counted = chances.groupBy(F.col("department_id").alias("_department"), F.col("due_date").alias("_date")).agg(
        F.sum("_tickets").alias("_due"), F.sum(F.col("_tickets") * F.col("_chance")).alias("_expected"), F.sum("_late").alias("_actual"))
    dates = F.sequence(F.to_date(start), F.date_add(F.to_date(start), days - 1))
    spine = fact.select("department_id").distinct().select(F.to_date(start).alias("forecast_from"), "department_id", F.explode(dates).alias("due_date"))
    joined = spine.join(counted, F.col("department_id").eqNullSafe(F.col("_department")) & (F.col("due_date") == F.col("_date")), "left")
    return joined.select("forecast_from", "department_id", "due_date", F.coalesce("_due", F.lit(0)).alias("due_tickets"),
                         F.coalesce("_expected", F.lit(0.0)).alias("expected_breaches"), F.coalesce("_actual", F.lit(0)).alias("actual_breaches"))
