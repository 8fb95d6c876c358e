"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads ``<source_dir>/<table>.parquet``, builds its plan from the raw
layer and returns the result DataFrame without collecting it.  Jobs whose
purpose includes storing tables write them under the session's warehouse, in
a namespace derived from ``source_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.functions import ntz_literal
from supportlake.plans import (
    backlog,
    breach_forecast,
    distributions,
    history,
    marts,
    models,
    quality,
    refresh,
    reports,
    service,
    staging,
    timeseries,
)
from supportlake.plans.landing import append_load
from supportlake.sources.calendar import calendar_spine as spine
from supportlake.sources.csv_lines import parse_csv_lines, with_file_ordered_seq
from supportlake.sources.export import export_csv, read_csv
from supportlake.sources.lineage import load_counts as counts
from supportlake.sources.lineage import stamp_lineage
from supportlake.sources.survey_feed import decode_survey_payloads
from supportlake.sources.tables import RawTables, TableStore, scan_table
from supportlake.streaming import jobs as streams

AS_OF = staging.DEFAULT_AS_OF


class Model:
    """The staging tables and marts of one raw layer, built lazily."""

    def __init__(self, raw: RawTables, as_of: str = AS_OF):
        self.raw = raw
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def departments_clean(self) -> DataFrame:
        return self._get("departments_clean", lambda: staging.stage_departments(self.raw.departments))

    @property
    def agents_clean(self) -> DataFrame:
        return self._get("agents_clean", lambda: staging.stage_agents(self.raw.agents))

    @property
    def surveys_clean(self) -> DataFrame:
        return self._get("surveys_clean", lambda: staging.stage_surveys(self.raw.surveys))

    @property
    def calendar_clean(self) -> DataFrame:
        return self._get("calendar_clean", lambda: staging.stage_calendar(self.raw.calendar))

    @property
    def tickets_clean(self) -> DataFrame:
        return self._get("tickets_clean", lambda: staging.stage_tickets(
            self.raw.tickets, self.departments_clean, self.as_of))

    @property
    def dim_agents(self) -> DataFrame:
        return marts.dim_agents(self.agents_clean)

    @property
    def dim_departments(self) -> DataFrame:
        return marts.dim_departments(self.departments_clean)

    @property
    def dim_calendar(self) -> DataFrame:
        return marts.dim_calendar(self.calendar_clean)

    @property
    def fact_tickets(self) -> DataFrame:
        return self._get("fact_tickets", lambda: marts.fact_tickets(self.tickets_clean, self.surveys_clean))

    @property
    def fct_support_daily(self) -> DataFrame:
        return marts.fct_support_daily(self.dim_calendar, self.fact_tickets)


def model(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> Model:
    return Model(RawTables(spark, source_dir), as_of)


def stage_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean tickets, replacing the staging ticket table."""
    return _store(spark, source_dir).write(model(spark, source_dir).tickets_clean, "staging", "tickets_clean")


def stage_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean agents, replacing the staging agent table."""
    return _store(spark, source_dir).write(model(spark, source_dir).agents_clean, "staging", "agents_clean")


def stage_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean departments, replacing the staging department table."""
    return _store(spark, source_dir).write(model(spark, source_dir).departments_clean, "staging",
                                           "departments_clean")


def stage_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean surveys, replacing the staging survey table."""
    return _store(spark, source_dir).write(model(spark, source_dir).surveys_clean, "staging", "surveys_clean")


def stage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean calendar, replacing the staging calendar table."""
    return _store(spark, source_dir).write(model(spark, source_dir).calendar_clean, "staging", "calendar_clean")


def fact_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ticket fact, stored as a mart table."""
    return _store(spark, source_dir).write(model(spark, source_dir).fact_tickets, "mart", "fact_tickets")


def fct_support_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily support fact, stored as a mart table, in date order."""
    stored = _store(spark, source_dir).write(model(spark, source_dir).fct_support_daily, "mart",
                                             "fct_support_daily")
    return stored.orderBy(F.col("support_date").asc_nulls_last())


# ---------------------------------------------------------------- staging and marts

def dim_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent dimension, stored as a mart table."""
    m = model(spark, source_dir)
    return _store(spark, source_dir).write(m.dim_agents, "mart", "dim_agents")


def dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The department dimension, stored as a mart table."""
    m = model(spark, source_dir)
    return _store(spark, source_dir).write(m.dim_departments, "mart", "dim_departments")


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension, stored as a mart table."""
    m = model(spark, source_dir)
    return _store(spark, source_dir).write(m.dim_calendar, "mart", "dim_calendar")


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_source(spark, source_dir)


# ---------------------------------------------------------------- reports

def sla_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.sla_by_department(m.fact_tickets, m.dim_departments)


def agent_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.agent_performance(m.fact_tickets, m.dim_agents)


def team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.team_performance(m.fact_tickets, m.dim_agents)


def agent_tenure_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.agent_tenure_kpis(m.fact_tickets, m.dim_agents, "2025-11-01")


def business_day_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.business_day_patterns(m.fact_tickets, m.dim_calendar)


def response_time_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.response_time_summary(model(spark, source_dir).fact_tickets)


def csat_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.csat_breakdown(model(spark, source_dir).fact_tickets)


def channel_issue_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_issue_distribution(model(spark, source_dir).fact_tickets)


def customer_ticket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_ticket_summary(model(spark, source_dir).fact_tickets)


def survey_response_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.survey_response_rate(model(spark, source_dir).fact_tickets)


def ticket_arrival_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ticket_arrival_heatmap(model(spark, source_dir).fact_tickets)


def department_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.department_monthly_rollup(model(spark, source_dir).fact_tickets)


def open_ticket_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.open_ticket_aging(model(spark, source_dir).fact_tickets, AS_OF)


def inactive_agent_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.inactive_agent_assignments(m.fact_tickets, m.dim_agents)


def top_breaching_agents_per_team(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return reports.top_breaching_agents_per_team(m.fact_tickets, m.dim_agents)


def repeat_contact_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_contact_customers(model(spark, source_dir).fact_tickets)


# ---------------------------------------------------------------- distributions

def response_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.response_time_percentiles(model(spark, source_dir).fact_tickets)


def approx_resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.approx_resolution_quantiles(model(spark, source_dir).fact_tickets)


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.approx_daily_distinct_customers(model(spark, source_dir).fact_tickets)


def resolution_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.resolution_survival(model(spark, source_dir).fact_tickets, AS_OF)


def sampled_ticket_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.sampled_ticket_audit(model(spark, source_dir).fact_tickets)


# ---------------------------------------------------------------- backlog

def open_ticket_days(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return backlog.open_ticket_days(m.fact_tickets, m.dim_calendar)


def department_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return backlog.department_backlog_daily(m.fact_tickets, m.dim_calendar, m.dim_departments)


def agent_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return backlog.agent_backlog_daily(m.fact_tickets, m.dim_calendar)


# ---------------------------------------------------------------- time series

def rolling_breach_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.rolling_breach_rate(model(spark, source_dir).fct_support_daily)


def support_weekly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.support_weekly_rollup(model(spark, source_dir).fct_support_daily)


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.daily_volume_anomalies(model(spark, source_dir).fct_support_daily)


def calendar_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return timeseries.calendar_coverage_gaps(m.calendar_clean, m.fact_tickets)


def calendar_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 121-day calendar source ending 2025-10-31, with the holidays of
    the clean calendar."""
    holidays = model(spark, source_dir).calendar_clean.where(F.col("is_holiday") == F.lit(True)).select(
        "calendar_date", "holiday_name")
    return spine(spark, "2025-10-31", 120, holidays)


# ---------------------------------------------------------------- quality

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight staging checks, stored as a table."""
    m = model(spark, source_dir)
    report = quality.quality_report(m.tickets_clean, m.agents_clean, m.departments_clean, m.surveys_clean)
    return _store(spark, source_dir).write(report, "quality", "quality_report")


def schema_test_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve schema tests, stored as a table."""
    m = model(spark, source_dir)
    report = quality.schema_test_report(m.tickets_clean, m.agents_clean, m.departments_clean,
                                        m.fact_tickets, m.dim_calendar, m.dim_agents, m.dim_departments)
    return _store(spark, source_dir).write(report, "quality", "schema_test_report")


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return quality.orphan_fact_rows(m.fact_tickets, m.dim_agents, m.dim_departments)


def orphan_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return quality.orphan_surveys(m.surveys_clean, m.tickets_clean)


def sentiment_rating_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sentiment_rating_conflicts(model(spark, source_dir).surveys_clean)


def _raw_dict(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, source_dir)
    return {name: raw.table(name) for name in RawTables.NAMES}


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys_report(_raw_dict(spark, source_dir))


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(_raw_dict(spark, source_dir))


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return counts(_raw_dict(spark, source_dir))


def ticket_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split clean tickets into a valid table and a quarantine table; return
    the quarantine."""
    m = model(spark, source_dir)
    store = _store(spark, source_dir)
    validated = store.write(quality.ticket_validation(m.tickets_clean, m.departments_clean, m.agents_clean),
                            "quality", "tickets_validated")
    store.write(quality.valid_tickets(validated), "quality", "tickets_valid")
    return store.write(quality.ticket_validation_quarantine(validated), "quality", "tickets_quarantine")


# ---------------------------------------------------------------- history

def ticket_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket periods across loads, stored as a history table that later loads extend."""
    return history.stored_history(_store(spark, source_dir), "ticket_periods", RawTables(spark, source_dir).tickets,
                                  history.ticket_version_history, history.extend_ticket_history)


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.status_transition_counts(history.ticket_version_history(RawTables(spark, source_dir).tickets))


def agent_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.agent_reassignments(RawTables(spark, source_dir).tickets)


def agent_handoff_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.agent_handoff_components(history.agent_reassignments(RawTables(spark, source_dir).tickets))


def agent_roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent periods across roster loads, stored as a history table that later loads extend."""
    return history.stored_history(_store(spark, source_dir), "agent_periods", RawTables(spark, source_dir).agents,
                                  history.agent_roster_history, history.extend_agent_history)


def agent_handoff_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    transfers = scan_table(spark, source_dir, "ticket_transfers")
    return history.agent_handoff_paths(RawTables(spark, source_dir).tickets, transfers, AS_OF)


def late_ticket_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.late_ticket_arrivals(RawTables(spark, source_dir).tickets)


# ---------------------------------------------------------------- landing

LANDING_TS = "2025-11-01 03:00:00"
NEW_LOAD = 6


def land_ticket_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the dropped ticket CSV lines as load 6: accepted rows are
    appended to the raw ticket table, bad lines go to a quarantine table and
    per-file counts to a load log."""
    lines = scan_table(spark, source_dir, "ticket_csv_lines")
    parsed = parse_csv_lines(lines, schemas.struct(*schemas.TICKET_DATA))
    sequenced = with_file_ordered_seq(parsed.accepted, lines)
    rows = stamp_lineage(sequenced, NEW_LOAD, LANDING_TS, source_file=F.col("file_name"))
    store = _store(spark, source_dir)
    store.write_load(parsed.rejected.withColumn("batch_id", F.lit(NEW_LOAD)), "quarantine", "ticket_csv_lines", NEW_LOAD)
    store.write_load(parsed.per_file.withColumn("batch_id", F.lit(NEW_LOAD)), "log", "ticket_csv_loads", NEW_LOAD)
    return append_load(store, "raw_tickets", rows, NEW_LOAD)


def land_survey_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the fetched survey responses once as load 6 and append the rows
    to the raw survey table; failed or unparseable responses are
    quarantined with their endpoint and status."""
    payloads = scan_table(spark, source_dir, "survey_payloads")
    decoded = decode_survey_payloads(payloads, NEW_LOAD, LANDING_TS)
    store = _store(spark, source_dir)
    store.write_load(decoded.quarantine.withColumn("batch_id", F.lit(NEW_LOAD)), "quarantine", "survey_payloads", NEW_LOAD)
    return append_load(store, "raw_surveys", decoded.rows, NEW_LOAD)


def upsert_ticket_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge load 6 (the landed ticket CSV) into the stored current ticket
    state: each ticket keeps its latest version."""
    store = _store(spark, source_dir)
    new_load = land_ticket_csv(spark, source_dir)
    refresh.ticket_state(store, RawTables(spark, source_dir).tickets)
    merged = refresh.upsert_tickets(store, new_load)
    return merged.drop("row_seq")


def export_daily_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily support fact as headered CSV and return the files read
    back with the fact's declared types."""
    path = _store(spark, source_dir).path("export", "fct_support_daily_csv")
    export_csv(model(spark, source_dir).fct_support_daily, path)
    return read_csv(spark, path, schemas.FCT_SUPPORT_DAILY)


# ---------------------------------------------------------------- refresh

def reload_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and replace the five staging tables; publish ``stg_*`` views."""
    return refresh.reload_staging(RawTables(spark, source_dir), _store(spark, source_dir), AS_OF)


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily entry point: staging, dimensions, both facts, both quality
    reports and load counts, all stored; returns the daily support fact."""
    return refresh.refresh_marts(RawTables(spark, source_dir), _store(spark, source_dir), AS_OF).fct_support_daily


def land_and_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily run: land the dropped ticket files and the fetched
    survey responses, then rebuild all marts from the given and the landed
    loads together; returns the daily support fact."""
    land_ticket_csv(spark, source_dir)
    land_survey_feed(spark, source_dir)
    store = _store(spark, source_dir)
    raw = RawTables(spark, source_dir).with_landed(store)
    return refresh.refresh_marts(raw, store, LANDING_TS).fct_support_daily


def backfill_daily_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily support fact as the run after each ticket load would have
    published it, and which dates a run restated.  Each run's fact is stored
    as a table of its own."""
    raw = RawTables(spark, source_dir)
    store = _store(spark, source_dir)
    loads = raw.tickets.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.max("ingestion_ts").alias("as_of")).orderBy("batch_id").collect()
    runs = [store.write_load(Model(raw.through(load.batch_id), str(load.as_of)).fct_support_daily.select(
        F.lit(load.batch_id).alias("run_batch_id"), "*"), "history", "fct_support_daily", load.batch_id) for load in loads]
    return timeseries.restatements(runs)


# ---------------------------------------------------------------- streaming

def _stream_store(spark: SparkSession, source_dir: str, name: str):
    """The store of a streaming job over one input folder, and its checkpoint
    there: calling the job again resumes the stream."""
    store = TableStore.for_source(spark, source_dir, suffix=name)
    return store, store.path("checkpoint", name)


def stream_ticket_state(spark: SparkSession, source_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, source_dir, "ticket_state")
    stream = streams.table_stream(spark, source_dir, schemas.RAW["raw_tickets"], "raw_tickets.parquet")
    return streams.ticket_state_stream(stream, store, checkpoint)


def stream_daily_created(spark: SparkSession, source_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, source_dir, "daily_created")
    stream = streams.table_stream(spark, source_dir, schemas.RAW["raw_tickets"], "raw_tickets.parquet")
    return streams.daily_created_stream(stream, store, checkpoint)


def stream_hourly_channel_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, source_dir, "hourly_channel")
    stream = streams.table_stream(spark, source_dir, schemas.RAW["raw_tickets"], "raw_tickets.parquet")
    return streams.hourly_channel_stream(stream, store, checkpoint)


def stream_survey_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land survey responses in the raw survey table as they are fetched, as
    parts of load 6; the next refresh of the landed loads reads them."""
    store = _store(spark, source_dir)
    stream = streams.table_stream(spark, source_dir, schemas.SURVEY_PAYLOADS, "survey_payloads.parquet")
    return streams.survey_landing_stream(stream, store, store.path("checkpoint", "survey_landing"), NEW_LOAD, LANDING_TS)


# ---------------------------------------------------------------- models

def _save_model(spark: SparkSession, source_dir: str, name: str, run) -> DataFrame:
    store = _store(spark, source_dir)
    trained_on = dt.date.today().isoformat()
    run.model.write().overwrite().save(store.path("models", f"{name}/{trained_on}"))
    store.write(run.metrics, "models", f"{name}_metrics", mode="append")
    return run.predictions


def _model_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ticket fact, stored: fitting, evaluation and scoring each read it."""
    return _store(spark, source_dir).write(model(spark, source_dir).fact_tickets, "models", "fact_tickets")


def breach_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    agents = model(spark, source_dir).dim_agents
    return _save_model(spark, source_dir, "breach_risk", models.breach_risk_scores(_model_tickets(spark, source_dir), agents))


def csat_rating_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return _save_model(spark, source_dir, "csat_rating", models.csat_rating_model(_model_tickets(spark, source_dir)))


def resolution_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return _save_model(spark, source_dir, "resolution_time",
                       models.resolution_time_model(_model_tickets(spark, source_dir)))


def ticket_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _save_model(spark, source_dir, "volume_forecast",
                       models.ticket_volume_forecast(model(spark, source_dir).fct_support_daily))


# ---------------------------------------------------------------- service quality

def reopened_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets reopened after being resolved or closed, from their history."""
    return service.reopened_tickets(history.ticket_version_history(RawTables(spark, source_dir).tickets))


def first_contact_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of resolved tickets never handed to another agent."""
    m = model(spark, source_dir)
    return service.first_contact_resolution(m.fact_tickets, history.agent_reassignments(m.raw.tickets))


def business_time_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA compliance per ticket when only business days count."""
    m = model(spark, source_dir)
    return service.business_time_sla(m.fact_tickets, m.dim_calendar, AS_OF)


def agent_workload_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How evenly each team's open tickets are spread over its agents per day."""
    m = model(spark, source_dir)
    return service.agent_workload_balance(backlog.agent_backlog_daily(m.fact_tickets, m.dim_calendar), m.dim_agents)


def sla_breach_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA breaches to expect in the seven days from now, and the same forecast from two weeks ago beside what happened.

    Each forecast is fitted on what was known at its time; the fitted shares are stored with that time.
    """
    store = _store(spark, source_dir)
    fact = store.write(model(spark, source_dir).fact_tickets, "mart", "_forecast_fact")
    forecasts = []
    for at, past in (("2025-11-01 00:00:00", False), ("2025-10-18 00:00:00", True)):
        fitted = distributions.resolution_survival(breach_forecast.known_at(fact, at), at).withColumn("trained_at", ntz_literal(at))
        shares = store.write(fitted, "models", f"resolution_survival_{at[:10]}")
        rows = breach_forecast.breach_forecast(fact, shares, at)
        forecasts.append(rows if past else rows.withColumn("actual_breaches", F.lit(None).cast("long")))
    return forecasts[0].unionByName(forecasts[1])
