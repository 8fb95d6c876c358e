"""Distributions of service times and customers: exact and approximate
quantiles, survival by age, approximate distinct counts, and a reproducible
audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.functions import elapsed_micros, ntz_literal
from supportlake.functions.time import MICROS_PER_HOUR
from supportlake.operators.percentiles import nearest_rank


def resolution_survival(fact: DataFrame, as_of: str) -> DataFrame:
    """Share of tickets still open after each hour, per department (NULL one
    group), with open tickets counted up to ``as_of`` (Kaplan and Meier's
    estimate).  Tickets with a negative duration are left out.

    Tickets are counted per department and hour first, so the running totals
    see one row for each hour."""
    micros = elapsed_micros(F.col("created_at"), F.coalesce("resolved_at", ntz_literal(as_of)))
    hours = fact.where(F.col("ticket_id").isNotNull() & (micros >= 0)).groupBy(
        "department_id", F.floor(micros / F.lit(float(MICROS_PER_HOUR))).cast("int").alias("age_hours")).agg(
        F.count(F.lit(1)).alias("_tickets"), F.count("resolved_at").alias("resolved_tickets"))
    department = Window.partitionBy("department_id")
    at_risk = hours.withColumn("at_risk", F.sum("_tickets").over(department.orderBy(F.desc("age_hours")))).where(
        F.col("resolved_tickets") > 0)
    stays = F.log(1 - F.col("resolved_tickets") / F.col("at_risk"))
    share = F.when(F.col("resolved_tickets") == F.col("at_risk"), F.lit(0.0)).otherwise(
        F.exp(F.sum(stays).over(department.orderBy("age_hours"))))
    return at_risk.select("department_id", "age_hours", "at_risk", "resolved_tickets", share.alias("open_share"))


def response_time_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of first-response and
    resolution minutes per department (NULL one group).

    Both measures go through one pass of the fact in long form (department,
    measure, value), so the fact is computed once."""
    measures = ("first_response_minutes", "resolution_minutes")
    long = fact.select("department_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("_m")).select(
        "department_id", "_m.measure", "_m.value")
    ranks = nearest_rank(long, ["department_id", "measure"], "value", (0.5, 0.9))
    departments = long.select("department_id").distinct()
    m = schemas.MINUTES
    out = departments
    for name, prefix, n_col in (("first_response_minutes", "first_response", "n_response"),
                                ("resolution_minutes", "resolution", "n_resolution")):
        part = ranks.where(F.col("measure") == name).select(
            F.col("department_id").alias(f"_d_{prefix}"), F.col("n").alias(n_col),
            F.col("p_0").cast(m).alias(f"p50_{prefix}_minutes"), F.col("p_1").cast(m).alias(f"p90_{prefix}_minutes"))
        out = out.join(part, F.col("department_id").eqNullSafe(F.col(f"_d_{prefix}")), "left")
    return out.select(
        "department_id", F.coalesce("n_response", F.lit(0)).alias("n_response"),
        "p50_first_response_minutes", "p90_first_response_minutes",
        F.coalesce("n_resolution", F.lit(0)).alias("n_resolution"),
        "p50_resolution_minutes", "p90_resolution_minutes")


def approx_resolution_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of resolution minutes per
    department from a mergeable quantile sketch.  Each estimate is a value of
    the group whose rank is within ``n / accuracy`` of the exact rank."""
    rows = fact.where(F.col("resolution_minutes").isNotNull()).withColumn(
        "_minutes", F.col("resolution_minutes").cast("double"))
    per = rows.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_minutes", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return per.select("department_id", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                      F.col("_q")[2].alias("q99"))


def approx_daily_distinct_customers(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per creation date: exact ticket count and a HyperLogLog++ estimate of
    distinct customers (relative standard deviation ``relative_sd``)."""
    rows = fact.where(F.col("created_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("created_date").agg(
        F.count("ticket_id").alias("tickets"),
        F.approx_count_distinct("customer_id", relative_sd).alias("customers_estimate"))


def sampled_ticket_audit(fact: DataFrame, fraction: float = 0.01, seed: int = 20251101) -> DataFrame:
    """Keep each ticket independently with probability ``fraction``.

    The decision is a seeded 64-bit hash of the ticket id, so it does not
    depend on partitioning or task order and reruns give the same rows; every
    department stratum is sampled at the same rate.
    """
    resolution = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("ticket_id")), F.lit(resolution)) < F.lit(int(fraction * resolution))
    rows = fact.where(F.col("ticket_id").isNotNull() & keep)
    return rows.select("ticket_id", "department_id", "agent_id", "priority", "status", "sla_breached_flag")
