"""The daily refresh: raw tables to staging, marts and quality reports, and
keyed upserts of newly landed loads into stored state.

Staging and mart tables are always rebuilt from the raw layer and replaced
whole, so a run that stopped midway is recovered by running again: partial
outputs are never read.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.operators.dedup import keep_last
from supportlake.plans import marts, quality, staging
from supportlake.sources.lineage import load_counts
from supportlake.sources.tables import RawTables, TableStore, conform

STAGING_VIEWS = {
    "tickets_clean": "stg_tickets",
    "agents_clean": "stg_agents",
    "departments_clean": "stg_departments",
    "surveys_clean": "stg_surveys",
    "calendar_clean": "stg_calendar",
}


class SchemaTestFailure(RuntimeError):
    """Raised after publication when a declared schema test fails."""


class SchemaTestWarning(UserWarning):
    """Given after publication when a declared schema test fails."""


def reload_staging(raw: RawTables, store: TableStore, as_of: str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the five staging tables, replace each completely, and publish
    them unchanged as ``stg_*`` views.  Returns ``(table_name, row_count)``
    with the number of rows written."""
    spark = raw.spark
    for name, schema in schemas.STAGING.items():
        store.ensure("staging", name, schema)
    departments = store.write(staging.stage_departments(raw.departments), "staging", "departments_clean")
    written = {
        "departments_clean": departments,
        "tickets_clean": store.write(staging.stage_tickets(raw.tickets, departments, as_of),
                                     "staging", "tickets_clean"),
        "agents_clean": store.write(staging.stage_agents(raw.agents), "staging", "agents_clean"),
        "surveys_clean": store.write(staging.stage_surveys(raw.surveys), "staging", "surveys_clean"),
        "calendar_clean": store.write(staging.stage_calendar(raw.calendar), "staging", "calendar_clean"),
    }
    for name, view in STAGING_VIEWS.items():
        written[name].createOrReplaceTempView(view)
    counts = [written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in STAGING_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@dataclass
class RefreshResult:
    fct_support_daily: DataFrame
    quality_report: DataFrame
    schema_test_report: DataFrame
    load_counts: DataFrame
    schema_tests_failed: bool


def refresh_marts(raw: RawTables, store: TableStore, as_of: str = staging.DEFAULT_AS_OF,
                  raise_on_failure: bool = False) -> RefreshResult:
    """Raw tables to staging, three dimensions, both facts, both quality
    reports and the load counts, all stored.  A failing schema test gives a
    ``SchemaTestWarning``, or an error with ``raise_on_failure``, after the
    marts are published; rerunning on unchanged raw tables gives identical
    tables."""
    reload_staging(raw, store, as_of)
    read = lambda name: store.read("staging", name)
    dims = {
        "dim_agents": store.write(marts.dim_agents(read("agents_clean")), "mart", "dim_agents"),
        "dim_departments": store.write(marts.dim_departments(read("departments_clean")), "mart", "dim_departments"),
        "dim_calendar": store.write(marts.dim_calendar(read("calendar_clean")), "mart", "dim_calendar"),
    }
    fact = store.write(marts.fact_tickets(read("tickets_clean"), read("surveys_clean")), "mart", "fact_tickets")
    daily = store.write(marts.fct_support_daily(dims["dim_calendar"], fact), "mart", "fct_support_daily")
    report = store.write(quality.quality_report(read("tickets_clean"), read("agents_clean"),
                                                read("departments_clean"), read("surveys_clean")),
                         "quality", "quality_report")
    tests = store.write(quality.schema_test_report(read("tickets_clean"), read("agents_clean"),
                                                   read("departments_clean"), fact, dims["dim_calendar"],
                                                   dims["dim_agents"], dims["dim_departments"]),
                        "quality", "schema_test_report")
    counts = store.write(load_counts({n: raw.table(n) for n in RawTables.NAMES}), "log", "load_counts")
    failed = tests.where(F.col("failures") > 0).limit(1).count() > 0
    if failed:
        message = "schema tests failed; see the stored schema_test_report"
        if raise_on_failure:
            raise SchemaTestFailure(message)
        warnings.warn(message, SchemaTestWarning, stacklevel=2)
    return RefreshResult(daily.orderBy("support_date"), report, tests, counts, failed)


# ---------------------------------------------------------------- keyed state

# Keyed state tables are partitioned by ``_first_batch``: the load in which a
# key first arrived.  A key's rows never change partition, so an upsert
# rewrites only the partitions of the keys it touches; new keys land in the
# new load's partition, and corrections touch the (usually recent) loads
# their keys came from.
FIRST_BATCH = "_first_batch"


def _key_match(key: str, other: str) -> F.Column:
    return F.col(key).eqNullSafe(F.col(other))


def keyed_state(store: TableStore, name: str, rows: DataFrame, key: str) -> DataFrame:
    """The stored latest version per key (NULL one key), created from
    ``rows`` when absent."""
    if not store.exists("state", name):
        latest = keep_last(rows, [key])
        first = rows.groupBy(F.col(key).alias("_k")).agg(F.min("batch_id").alias(FIRST_BATCH))
        tagged = latest.join(first, _key_match(key, "_k")).drop("_k")
        store.write(tagged, "state", name, partition_by=[FIRST_BATCH])
    return store.read("state", name)


def first_batches(state: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """``(key, _first_batch)`` for every key of ``new_rows``: the stored
    partition for known keys, the earliest load in ``new_rows`` for new ones."""
    incoming = new_rows.groupBy(F.col(key).alias("_k")).agg(F.min("batch_id").alias("_new_first"))
    known = state.select(F.col(key).alias("_s"), F.col(FIRST_BATCH).alias("_known_first"))
    return incoming.join(known, _key_match("_k", "_s"), "left").select(
        F.col("_k"), F.coalesce("_known_first", "_new_first").alias(FIRST_BATCH))


def upsert_latest(store: TableStore, name: str, new_rows: DataFrame, key: str) -> DataFrame:
    """Merge a load into the stored state: per key (NULL one key) the version
    with the highest ``batch_id``, then ``row_seq``.  Only the partitions of
    the load's keys are recomputed and replaced; merging the same load again
    changes nothing."""
    state = store.read("state", name)
    assigned = store.write(first_batches(state, new_rows, key), "state", f"_{name}_assigned")
    # named in the filter: a join on so few values would bring a whole partition into one task
    touched = [row[FIRST_BATCH] for row in assigned.select(FIRST_BATCH).distinct().collect()]
    current = state.where(F.col(FIRST_BATCH).isin(touched))
    incoming = new_rows.join(assigned, _key_match(key, "_k")).drop("_k")
    merged = keep_last(current.unionByName(incoming.select(*state.columns)), [key])
    staged = store.write(merged, "state", f"_{name}_staged")
    store.write(staged, "state", name, partition_by=[FIRST_BATCH], dynamic=True)
    return store.read("state", name)


def ticket_state(store: TableStore, raw_tickets: DataFrame) -> DataFrame:
    """Current version of every ticket over all loads of the raw table.

    The rows merged from each load are counted, so loads that are new or have
    grown since the last call are merged into the stored state.
    """
    merged = raw_tickets.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    if not store.exists("state", "tickets"):
        state = keyed_state(store, "tickets", raw_tickets, "ticket_id")
    else:
        known = store.read("state", "_tickets_loads")
        changed = [r["batch_id"] for r in merged.exceptAll(known).collect()]
        state = store.read("state", "tickets")
        if changed:
            loads = raw_tickets.where(F.col("batch_id").isin(changed))
            state = upsert_latest(store, "tickets", conform(loads, schemas.RAW["raw_tickets"]), "ticket_id")
    store.write(merged, "state", "_tickets_loads")
    return state


def upsert_tickets(store: TableStore, new_load: DataFrame) -> DataFrame:
    """Merge a ticket load into the stored ticket state."""
    merged = upsert_latest(store, "tickets", conform(new_load, schemas.RAW["raw_tickets"]), "ticket_id")
    return conform(merged, schemas.struct(*schemas.TICKET_DATA, ("batch_id", schemas.I), ("row_seq", schemas.L)))
