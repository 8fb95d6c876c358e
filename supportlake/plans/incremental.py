"""Incremental refresh of the marts after one new load.

State kept between loads (all stored tables):

* ``state/tickets`` and ``state/surveys``: the latest raw version per key,
  partitioned by the load in which the key first arrived;
* ``state/departments`` and ``state/calendar``: latest raw versions of the
  two small reference tables;
* ``mart/fact_base``: the ticket fact without the breach flag, partitioned
  like the ticket state.

The breach flag of an open ticket depends on ``as_of``, so it is derived
from stored columns when the fact is read rather than stored.  A new load
then changes only the fact rows of affected tickets: tickets with a new
version, tickets a changed survey points at (before or after the change),
and tickets of departments whose clean row changed.  Only their partitions
are rewritten.  The result equals a full rebuild over all loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.functions import ntz_literal, sla_breach_flag
from supportlake.operators.dedup import keep_last
from supportlake.plans import marts, staging
from supportlake.plans.refresh import FIRST_BATCH, keyed_state, upsert_latest
from supportlake.sources.tables import RawTables, TableStore, conform

FACT_BASE_COLUMNS = [f.name for f in schemas.FACT_TICKETS.fields if f.name != "sla_breached_flag"]


def _fact_rows(tickets_latest: DataFrame, surveys_latest: DataFrame, departments_clean: DataFrame,
               as_of: str) -> DataFrame:
    tickets_clean = staging.stage_tickets(tickets_latest, departments_clean, as_of)
    surveys_clean = staging.stage_surveys(surveys_latest)
    return marts.fact_tickets(tickets_clean, surveys_clean).select(*FACT_BASE_COLUMNS)


def with_breach_flag(fact_base: DataFrame, as_of: str) -> DataFrame:
    """The ticket fact at ``as_of``: the stored columns plus the breach flag."""
    flag = sla_breach_flag(F.col("created_at"), F.col("resolved_at"), F.col("resolution_minutes"),
                           F.col("sla_target_hours"), ntz_literal(as_of))
    return conform(fact_base.withColumn("sla_breached_flag", flag), schemas.FACT_TICKETS)


def build_state(store: TableStore, raw: RawTables, as_of: str) -> DataFrame:
    """Build every stored state from scratch; returns the daily fact."""
    tickets = keyed_state(store, "tickets", raw.tickets, "ticket_id")
    surveys = keyed_state(store, "surveys", raw.surveys, "survey_id")
    departments = store.write(keep_last(raw.departments, ["department_id"]), "state", "departments")
    calendar = store.write(keep_last(raw.calendar, ["calendar_date"]), "state", "calendar")
    fact = _with_first_batch(_fact_rows(tickets.drop(FIRST_BATCH), surveys.drop(FIRST_BATCH),
                                        staging.stage_departments(departments), as_of), tickets)
    base = store.write(fact, "mart", "fact_base", partition_by=[FIRST_BATCH])
    return marts.fct_support_daily(marts.dim_calendar(staging.stage_calendar(calendar)),
                                   with_breach_flag(base.drop(FIRST_BATCH), as_of))


def _with_first_batch(fact: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tag fact rows with their ticket's state partition."""
    parts = tickets.select(F.col("ticket_id").alias("_t"), FIRST_BATCH)
    return fact.join(parts, F.col("ticket_id").eqNullSafe(F.col("_t"))).drop("_t")


def _ids(df: DataFrame, col: str = "ticket_id") -> DataFrame:
    return df.select(F.col(col).alias("_id")).distinct()


def _null_safe_semi(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return df.join(ids, F.col("ticket_id").eqNullSafe(F.col("_id")), how)


def apply_load(store: TableStore, load: dict[str, DataFrame], as_of: str, load_id: int) -> DataFrame:
    """Merge one load (raw rows keyed by raw table name) into the stored
    state and return the daily support fact at ``as_of``.

    A run that stops midway can be repeated with the same ``load_id``: the
    tickets the load affects are recorded before any state changes and
    reused, upserts are idempotent, and the department and calendar states
    are replaced only after the fact."""
    tickets_new = load["raw_tickets"]
    surveys_new = load["raw_surveys"]
    old_departments = staging.stage_departments(store.read("state", "departments"))

    seed_name = f"_affected_seed_{load_id}"
    if store.exists("state", seed_name):
        affected = store.read("state", seed_name)
    else:
        survey_keys = surveys_new.select(F.col("survey_id").alias("_sid")).distinct()
        old_survey_tickets = store.read("state", "surveys").join(
            survey_keys, F.col("survey_id").eqNullSafe(F.col("_sid")), "left_semi")
        seed = _ids(tickets_new).unionByName(_ids(surveys_new)).unionByName(_ids(old_survey_tickets))
        affected = store.write(seed.distinct(), "state", seed_name)

    departments = store.write(
        keep_last(store.read("state", "departments").unionByName(
            conform(load["raw_departments"], schemas.RAW["raw_departments"])), ["department_id"]),
        "state", "_departments_next")
    new_departments = staging.stage_departments(departments)
    changed_departments = (new_departments.select("department_id", "sla_hours")
                           .exceptAll(old_departments.select("department_id", "sla_hours"))
                           .unionByName(old_departments.select("department_id", "sla_hours")
                                        .exceptAll(new_departments.select("department_id", "sla_hours")))
                           .select(F.col("department_id").alias("_dept")).distinct())

    tickets = upsert_latest(store, "tickets", conform(tickets_new, schemas.RAW["raw_tickets"]), "ticket_id")
    surveys = upsert_latest(store, "surveys", conform(surveys_new, schemas.RAW["raw_surveys"]), "survey_id")

    fact_base = store.read("mart", "fact_base")
    dept_tickets = fact_base.join(changed_departments,
                                  F.col("department_id").eqNullSafe(F.col("_dept")), "left_semi")
    affected = store.write(affected.unionByName(_ids(dept_tickets)).distinct(), "state", "_affected")

    touched_tickets = _null_safe_semi(tickets, affected, "left_semi")
    touched_surveys = surveys.drop(FIRST_BATCH).join(
        affected, F.col("ticket_id") == F.col("_id"), "left_semi")
    recomputed = _with_first_batch(
        _fact_rows(touched_tickets.drop(FIRST_BATCH), touched_surveys, new_departments, as_of), touched_tickets)

    # A join on the few partition values would bring a whole partition into one task.
    parts = [row[FIRST_BATCH] for row in touched_tickets.select(FIRST_BATCH).distinct().collect()]
    kept = _null_safe_semi(fact_base.where(F.col(FIRST_BATCH).isin(parts)), affected, "left_anti")
    staged = store.write(kept.unionByName(recomputed), "mart", "_fact_base_staged")
    store.write(staged, "mart", "fact_base", partition_by=[FIRST_BATCH], dynamic=True)
    store.write(departments, "state", "departments")

    calendar = store.write(
        keep_last(store.read("state", "calendar").unionByName(
            conform(load["raw_calendar"], schemas.RAW["raw_calendar"])), ["calendar_date"]),
        "state", "_calendar_next")
    store.write(calendar, "state", "calendar")
    fact = with_breach_flag(store.read("mart", "fact_base").drop(FIRST_BATCH), as_of)
    dim = marts.dim_calendar(staging.stage_calendar(store.read("state", "calendar")))
    return marts.fct_support_daily(dim, fact)
