"""Keyed state is merged without bringing a partition into one task."""

import uuid

from pyspark.sql import functions as F

from supportlake.plans.refresh import FIRST_BATCH, keyed_state, upsert_latest
from supportlake.sources.tables import RawTables, TableStore


def test_upsert_does_not_join_on_the_partition(spark, run_dir, sf0001, monkeypatch):
    raw = RawTables(spark, sf0001).tickets
    store = TableStore(spark, f"{run_dir}/state-{uuid.uuid4().hex[:6]}")
    keyed_state(store, "tickets", raw.where(F.col("batch_id") < 5), "ticket_id")
    plans, write = [], store.write
    monkeypatch.setattr(store, "write", lambda df, *a, **k: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *a, **k))
    upsert_latest(store, "tickets", raw.where(F.col("batch_id") == 5), "ticket_id")
    assert plans and not any(f"Join LeftSemi, ({FIRST_BATCH}" in plan for plan in plans)
