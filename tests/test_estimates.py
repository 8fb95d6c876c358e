"""Approximate and sampled results within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from supportlake import jobs


def test_quantile_ranks_within_one_percent(spark, sf001):
    fact = jobs.fact_tickets(spark, sf001)
    est = {r.department_id: r for r in jobs.approx_resolution_quantiles(spark, sf001).collect()}
    values = {}
    for r in fact.where(F.col("resolution_minutes").isNotNull()).select("department_id", "resolution_minutes").collect():
        values.setdefault(r.department_id, []).append(float(r.resolution_minutes))
    for dept, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[dept].n == n
        for p, q in ((0.5, est[dept].q50), (0.9, est[dept].q90), (0.99, est[dept].q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_customers_within_five_percent(spark, sf001):
    fact = jobs.fact_tickets(spark, sf001).where(F.col("created_date").isNotNull() & F.col("customer_id").isNotNull())
    exact = {r.created_date: (r.t, r.c) for r in fact.groupBy("created_date").agg(
        F.count_distinct("ticket_id").alias("t"), F.count_distinct("customer_id").alias("c")).collect()}
    for r in jobs.approx_daily_distinct_customers(spark, sf001).collect():
        t, c = exact[r.created_date]
        assert r.tickets == t and abs(r.customers_estimate - c) <= 0.05 * c


def test_sample_is_reproducible_and_proportional(spark, sf001):
    first = sorted(r.ticket_id for r in jobs.sampled_ticket_audit(spark, sf001).collect())
    again = sorted(r.ticket_id for r in jobs.sampled_ticket_audit(spark, sf001).collect())
    assert first == again and len(first) == len(set(first))
    fact = jobs.fact_tickets(spark, sf001).where(F.col("ticket_id").isNotNull())
    sizes = {r.department_id: r["count"] for r in fact.groupBy("department_id").count().collect()}
    picked = {}
    for r in jobs.sampled_ticket_audit(spark, sf001).collect():
        picked[r.department_id] = picked.get(r.department_id, 0) + 1
    for dept, n in sizes.items():
        k = picked.get(dept, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9
        if n >= 1000:
            assert k > 0
