"""Property tests on generated rows: the normaliser equals Python's
strip/lower/upper, minute rounding equals exact decimal rounding, and the
backlog sweep equals counting open tickets per date by brute force."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlake import schemas
from supportlake.functions import normalize_code, rounded_minutes
from supportlake.plans import marts

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=30))
def test_normalize_code_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(normalize_code(F.col("v")).alias("c")).collect()]
    assert got == ["UNKNOWN" if v is None else v.strip().lower().upper() for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**6, max_value=10**13), min_size=1, max_size=40))
def test_rounded_minutes_match_decimal(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = [r.x for r in df.select(rounded_minutes(F.col("m")).alias("x")).collect()]
    want = [None if m < 0 else (Decimal(m) / Decimal(60_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for m in micros]
    assert got == want


day = st.integers(min_value=0, max_value=20)


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.one_of(st.none(), day), st.one_of(st.none(), day)),
                min_size=1, max_size=40),
       st.lists(day, min_size=1, max_size=10, unique=True))
def test_backlog_sweep_matches_brute_force(spark, tickets, calendar_days):
    base = dt.date(2026, 1, 1)
    rows = []
    for i, (has_id, created, resolved) in enumerate(tickets):
        created_d = None if created is None else base + dt.timedelta(days=created)
        resolved_d = None if resolved is None else base + dt.timedelta(days=resolved)
        rows.append((f"T{i}" if has_id else None,
                     None if created_d is None else dt.datetime.combine(created_d, dt.time(9)),
                     None if resolved_d is None else dt.datetime.combine(resolved_d, dt.time(17)),
                     created_d, resolved_d))
    fact = spark.createDataFrame(rows, "ticket_id string, created_at timestamp_ntz, resolved_at timestamp_ntz, "
                                       "created_date date, resolved_date date")
    for f in schemas.FACT_TICKETS.fields:
        if f.name not in fact.columns:
            fact = fact.withColumn(f.name, F.lit(None).cast(f.dataType))
    fact = fact.withColumn("sla_breached_flag", F.lit(0))
    calendar = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in calendar_days], "calendar_date date")
    for f in schemas.DIM_CALENDAR.fields:
        if f.name not in calendar.columns:
            calendar = calendar.withColumn(f.name, F.lit(None).cast(f.dataType))
    got = {r.support_date: (r.tickets_created, r.tickets_resolved, r.open_backlog)
           for r in marts.fct_support_daily(calendar, fact).collect()}
    want = {}
    for d in calendar_days:
        cd = base + dt.timedelta(days=d)
        ids = [r for r in rows if r[0] is not None]
        want[cd] = (sum(1 for r in ids if r[3] == cd), sum(1 for r in ids if r[4] == cd),
                    sum(1 for r in ids if r[3] is not None and r[3] <= cd and (r[4] is None or r[4] > cd)))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A1", "A1", "A1", "A2", None]), st.integers(0, 70),
                          st.one_of(st.none(), st.integers(0, 25))), min_size=1, max_size=50),
       st.lists(st.integers(0, 80), min_size=1, max_size=12, unique=True))
def test_agent_backlog_matches_brute_force(spark, tickets, calendar_days):
    from supportlake.plans import backlog
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i, (agent, created_hours, resolve_days) in enumerate(tickets):
        created = base + dt.timedelta(hours=created_hours * 7)
        resolved = None if resolve_days is None else created + dt.timedelta(days=resolve_days - 5)
        rows.append((f"T{i:03d}", agent, created, resolved, created.date(), None if resolved is None else resolved.date()))
    fact = spark.createDataFrame(rows, "ticket_id string, agent_id string, created_at timestamp_ntz, "
                                       "resolved_at timestamp_ntz, created_date date, resolved_date date")
    calendar = spark.createDataFrame([((base + dt.timedelta(days=d)).date(),) for d in calendar_days],
                                     "calendar_date date")
    got = {(r.calendar_date, r.agent_id): (r.open_tickets, r.oldest_created_at)
           for r in backlog.agent_backlog_daily(fact, calendar).collect()}
    want = {}
    for d in calendar_days:
        day_ = (base + dt.timedelta(days=d)).date()
        for agent in {r[1] for r in rows}:
            open_ = [r for r in rows if r[1] == agent and r[4] <= day_ and (r[5] is None or r[5] > day_)]
            if open_:
                want[(day_, agent)] = (len(open_), min(r[2] for r in open_))
    assert got == want
