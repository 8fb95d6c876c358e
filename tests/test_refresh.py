"""The stored refresh: reruns are identical, repeated upserts change
nothing, and the daily plan keeps to JVM operators without nested loops."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from supportlake import jobs
from supportlake.operators.dedup import keep_last
from supportlake.plans import refresh
from supportlake.sources.tables import RawTables, TableStore


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rerun_gives_identical_tables(spark, run_dir, sf0001):
    store = TableStore(spark, f"{run_dir}/refresh-{uuid.uuid4().hex[:6]}")
    raw = RawTables(spark, sf0001)
    first = refresh.refresh_marts(raw, store)
    snapshot = {n: _rows(store.read("mart", n)) for n in ("fact_tickets", "fct_support_daily", "dim_agents")}
    reports = _rows(first.quality_report), _rows(first.schema_test_report)
    second = refresh.refresh_marts(raw, store)
    assert {n: _rows(store.read("mart", n)) for n in snapshot} == snapshot
    assert (_rows(second.quality_report), _rows(second.schema_test_report)) == reports
    assert second.schema_tests_failed == (second.schema_test_report.where(F.col("failures") > 0).count() > 0)


def test_repeated_upsert_changes_nothing(spark, run_dir, sf0001):
    store = TableStore(spark, f"{run_dir}/upsert-{uuid.uuid4().hex[:6]}")
    raw = RawTables(spark, sf0001).tickets
    refresh.ticket_state(store, raw.where(F.col("batch_id") <= 4))
    load = raw.where(F.col("batch_id") == 5)
    merged = refresh.upsert_tickets(store, load)
    once = _rows(merged)
    assert once == _rows(refresh.upsert_tickets(store, load))
    assert once == _rows(keep_last(raw, ["ticket_id"]).select(*merged.columns))


def test_ticket_state_takes_in_loads_that_came_later(spark, run_dir, sf0001):
    store = TableStore(spark, f"{run_dir}/state-{uuid.uuid4().hex[:6]}")
    raw = RawTables(spark, sf0001).tickets
    refresh.ticket_state(store, raw.where(F.col("batch_id") <= 4))
    state = refresh.ticket_state(store, raw).select(*raw.columns)
    assert _rows(state) == _rows(keep_last(raw, ["ticket_id"]))


def test_stored_results_outlive_the_next_write(spark, run_dir):
    store = TableStore(spark, f"{run_dir}/versions-{uuid.uuid4().hex[:6]}")
    first = store.write(spark.range(3).toDF("n"), "mart", "numbers")
    store.write(spark.range(5).toDF("n"), "mart", "numbers")
    fails = F.when(F.col("id") == 8, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made up for the test"):
        store.write(spark.range(9).select(fails.alias("n")), "mart", "numbers")
    assert (first.count(), store.read("mart", "numbers").count()) == (3, 5)


def test_daily_plan_has_no_python_or_nested_loop(spark, sf001):
    plan = jobs.fct_support_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_incremental_load_applied_twice_equals_full_rebuild(spark, run_dir, sf0001):
    from supportlake.plans import incremental
    store = TableStore(spark, f"{run_dir}/incremental-{uuid.uuid4().hex[:6]}")
    raw = RawTables(spark, sf0001)
    incremental.build_state(store, raw.only_batches([1, 2, 3, 4]), "2025-10-31 01:30:00")
    load = {name: raw.table(name).where(F.col("batch_id") == 5) for name in RawTables.NAMES}
    first = _rows(incremental.apply_load(store, load, "2025-11-01 00:00:00", load_id=5))
    again = _rows(incremental.apply_load(store, load, "2025-11-01 00:00:00", load_id=5))
    full = _rows(jobs.model(spark, sf0001, "2025-11-01 00:00:00").fct_support_daily)
    assert first == again == full


def test_landed_loads_reach_the_marts(spark, run_dir, sf0001):
    with pytest.warns(refresh.SchemaTestWarning):
        daily = _rows(jobs.land_and_refresh(spark, sf0001))
    store = TableStore.for_source(spark, sf0001)
    given = RawTables(spark, sf0001)
    landed = {name: store.read_loads("raw", name, given.table(name).schema) for name in ("raw_tickets", "raw_surveys")}
    new = landed["raw_tickets"].where("ticket_id IS NOT NULL").select("ticket_id").distinct()
    assert new.count() == new.join(store.read("mart", "fact_tickets"), "ticket_id", "left_semi").count() > 0
    together = RawTables(spark, sf0001, {name: [rows] for name, rows in landed.items()})
    assert daily == _rows(jobs.Model(together, jobs.LANDING_TS).fct_support_daily)
    rows = landed["raw_tickets"].count()
    assert daily == _rows(jobs.land_and_refresh(spark, sf0001))
    assert rows == store.read_loads("raw", "raw_tickets", given.tickets.schema).count()


def test_backfilled_runs_stay_as_published(spark, run_dir, sf0001):
    runs = jobs.backfill_daily_runs(spark, sf0001).toPandas()
    assert sorted(runs.run_batch_id.unique()) == [1, 2, 3, 4, 5]
    counts = ["tickets_created", "tickets_resolved", "open_backlog", "sla_breach_count"]
    published = {(r.run_batch_id, r.support_date): tuple(getattr(r, c) for c in counts) for r in runs.itertuples()}
    for r in runs.itertuples():
        before = published.get((r.run_batch_id - 1, r.support_date))
        assert r.restated == (before is not None and before != published[r.run_batch_id, r.support_date])
    as_of = str(RawTables(spark, sf0001).tickets.where("batch_id = 5").selectExpr("max(ingestion_ts)").first()[0])
    last = jobs.model(spark, sf0001, as_of).fct_support_daily
    assert {d: published[5, d] for _, d in published if (5, d) in published} == {r.support_date: tuple(r[c] for c in counts) for r in last.collect()}


def test_partial_writes_leave_earlier_readers_intact(spark, run_dir):
    store = TableStore(spark, f"{run_dir}/partial-writes")
    frame = lambda rows: spark.createDataFrame(rows, "load int, value string")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    first = store.write(frame([(1, "a"), (2, "b"), (None, "c")]), "state", "parts", partition_by=["load"])
    second = store.write(frame([(2, "new"), (3, "d")]), "state", "parts", partition_by=["load"], dynamic=True)
    assert rows(first) == [(1, "a"), (2, "b"), (None, "c")]
    assert rows(second) == rows(store.read("state", "parts")) == [(1, "a"), (2, "new"), (3, "d"), (None, "c")]

    @F.udf("string")
    def fail(value):
        raise ValueError(value)

    with pytest.raises(Exception, match="ValueError"):  # a write that stops midway changes nothing
        store.write(frame([(1, "x")]).withColumn("value", fail("value")), "state", "parts", partition_by=["load"], dynamic=True)
    assert rows(store.read("state", "parts")) == rows(second)
    store.write(frame([]), "state", "parts", partition_by=["load"], dynamic=True)
    assert rows(store.read("state", "parts")) == rows(second)


def test_daily_run_lands_responses_of_any_number(spark, run_dir, sf0001, monkeypatch):
    folder = f"{run_dir}/daily-{uuid.uuid4().hex[:6]}"
    for name in (*RawTables.NAMES, "survey_payloads", "ticket_csv_lines"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows = rows.withColumn("payload_id", F.col("payload_id") + 10**11) if name == "survey_payloads" else rows
        rows.write.parquet(f"{folder}/{name}.parquet")

    class Reached(Exception):
        pass

    def look(raw, *rest):
        assert raw.surveys.where(F.col("batch_id") == jobs.NEW_LOAD).count() == jobs.land_survey_feed(spark, sf0001).count() > 0
        raise Reached

    monkeypatch.setattr(refresh, "refresh_marts", look)
    with pytest.raises(Reached):
        jobs.land_and_refresh(spark, folder)
