"""The breach forecast: close to what happened, and blind to what came later."""

from __future__ import annotations

from pyspark.sql import functions as F

from supportlake import jobs
from supportlake.functions import ntz_literal
from supportlake.plans.breach_forecast import breach_forecast, known_at
from supportlake.plans.distributions import resolution_survival

AT = "2025-10-18 00:00:00"


def forecast(fact):
    return breach_forecast(fact, resolution_survival(known_at(fact, AT), AT), AT)


def test_forecast_is_close_and_uses_nothing_later(spark, data_root):
    fact = jobs.model(spark, f"{data_root}/sf0.1").fact_tickets
    rows = {(r["department_id"], r["due_date"]): r for r in forecast(fact).collect()}
    assert len(rows) == 7 * fact.select("department_id").distinct().count()
    assert all(0 <= r["expected_breaches"] <= r["due_tickets"] for r in rows.values())
    expected, actual = (sum(r[name] for r in rows.values()) for name in ("expected_breaches", "actual_breaches"))
    assert abs(expected - actual) < 0.1 * actual

    # outcomes after the date are made up anew: all tickets stay open, and none was created later
    other = fact.where(F.col("created_at") <= ntz_literal(AT)).withColumn("resolved_at", F.when(F.col("resolved_at") <= ntz_literal(AT), F.col("resolved_at")))
    again = {(r["department_id"], r["due_date"]): r for r in forecast(other).collect()}
    assert all(abs(r["expected_breaches"] - rows[key]["expected_breaches"]) < 1e-9 for key, r in again.items())
    assert sum(r["actual_breaches"] for r in again.values()) == sum(r["due_tickets"] for r in rows.values())


def test_due_tickets_are_counted_by_hand(spark):
    # Made-up tickets with a target of 48 hours: of ten resolved ones half took 10 hours and half 60.
    rows = [(f"R{i}", "D1", "2025-10-01 00:00:00", "2025-10-01 10:00:00" if i % 2 else "2025-10-03 12:00:00", 48) for i in range(10)]
    rows += [("A", "D1", "2025-10-17 12:00:00", "2025-10-18 06:00:00", 48), ("B", "D1", "2025-10-17 12:00:00", None, 48), (None, "D1", "2025-10-17 12:00:00", None, 48)]
    fact = spark.createDataFrame(rows, "ticket_id string, department_id string, created_at string, resolved_at string, sla_target_hours int").withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in ("created_at", "resolved_at")})
    due = [tuple(r)[2:] for r in forecast(fact).where("due_tickets > 0").collect()]
    assert [(str(date), tickets, round(breaches, 6), actual) for date, tickets, breaches, actual in due] == [("2025-10-19", 2, 2.0, 1)]
