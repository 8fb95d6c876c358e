"""A hand-built set of raw rows exercising every edge of the cleaning and
daily metrics: superseded versions, exact-on-target and 0.1 s late tickets,
a rounding tie, inverted and same-day times, unknown keys, a ticket older
than the calendar, a NULL creation time and NULL ticket ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from supportlake import schemas
from supportlake.plans import marts, staging

AS_OF = "2026-01-05 12:00:00"
LOAD_TS = dt.datetime(2026, 1, 5, 1, 30)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def with_audit(rows):
    return [(*r, LOAD_TS, "fixture.csv", 1, i) for i, r in enumerate(rows, start=1)]


@pytest.fixture(scope="module")
def edge(spark):
    departments = spark.createDataFrame(with_audit([
        ("D001", "Support", 12), ("D001", "Support", 24), ("D002", "Billing", 48), ("D003", "Accounts", None),
    ]), schemas.RAW["raw_departments"])
    agents = spark.createDataFrame(with_audit([
        ("A001", "Ana", " Tier 1 ", "M", "Oslo", True, dt.date(2024, 1, 1)),
        ("A002", "Bo", "Billing  Ops", "M", "Remote", True, dt.date(2024, 1, 1)),
        ("A003", "Cy", None, "M", "Remote", False, dt.date(2024, 1, 1)),
    ]), schemas.RAW["raw_agents"])
    surveys = spark.createDataFrame(with_audit([
        ("S1", "T1", 5, "negative", None), ("S2", "T1", 2, "Positive", None), ("S3", "T2", 4, "neutral", None),
        ("S3", "T2", 6, "neutral", None), ("S4", "T3", 3, None, None), ("S5", "T3", 1, "positive", None),
        ("S6", "T4", None, "positive", None), ("S7", "T99", 4, "neutral", None),
    ]), schemas.RAW["raw_surveys"])
    t = lambda tid, dept, agent, created, resp, res, prio: (
        tid, "C1", dept, agent, ts(created), ts(resp), ts(res), prio, "open", "email", "bug")
    tickets = spark.createDataFrame(with_audit([
        t("T1", "D001", "A001", "2026-01-01 09:00:00", None, None, "low"),
        t("T1", "D001", "A001", "2026-01-01 09:00:00", "2026-01-01 09:30:00", "2026-01-02 09:00:00", "Low"),
        t("T2", "D001", "A002", "2026-01-01 10:00:00", "2026-01-01 10:00:00.300000", "2026-01-02 10:00:00.100000",
          "HIGH"),
        t("T3", "D002", "A001", "2026-01-02 08:00:00", None, None, " urgent\t"),
        t("T4", "D002", "A003", "2026-01-04 12:00:00", "2026-01-04 13:00:00", None, None),
        t("T5", "D001", "A001", "2026-01-03 12:00:00", "2026-01-03 11:00:00", "2026-01-01 12:00:00", "p1"),
        t("T6", "D999", "A999", "2026-01-03 08:00:00", "2026-01-03 10:00:00", "2026-01-03 09:00:00", "medium"),
        t("T7", "D002", None, "2025-12-30 00:00:00", None, "2026-01-07 00:00:00", " "),
        t("T8", "D001", "A001", None, None, "2026-01-02 00:00:00", "low"),
        t(None, "D001", "A001", "2026-01-05 00:00:00", None, None, "low"),
        t(None, "D001", "A001", "2026-01-01 00:00:00", None, None, "low"),
    ]), schemas.RAW["raw_tickets"])
    calendar = spark.createDataFrame(with_audit([
        (dt.date(2026, 1, d), False, False, None) for d in range(1, 6)]), schemas.RAW["raw_calendar"])
    depts = staging.stage_departments(departments)
    clean = staging.stage_tickets(tickets, depts, AS_OF)
    surveys_clean = staging.stage_surveys(surveys)
    agents_clean = staging.stage_agents(agents)
    fact = marts.fact_tickets(clean, surveys_clean)
    daily = marts.fct_support_daily(marts.dim_calendar(staging.stage_calendar(calendar)), fact)
    return {"fact": fact, "daily": daily, "tickets": clean, "agents": agents_clean,
            "departments": depts, "surveys": surveys_clean, "calendar": calendar}


def test_fact_values(edge):
    got = {r.ticket_id: r for r in edge["fact"].collect() if r.ticket_id is not None}
    d = lambda x: None if x is None else Decimal(x)
    expected = {
        "T1": ("LOW", d("30.00"), d("1440.00"), 24, 0, 5, "POSITIVE"),
        "T2": ("HIGH", d("0.01"), d("1440.00"), 24, 1, None, None),
        "T3": ("URGENT", None, None, 48, 1, 3, "UNKNOWN"),
        "T4": ("UNKNOWN", d("60.00"), None, 48, 0, None, None),
        "T5": ("P1", None, None, 24, 0, None, None),
        "T6": ("MEDIUM", d("120.00"), d("60.00"), 0, 1, None, None),
        "T7": ("", None, d("11520.00"), 48, 1, None, None),
        "T8": ("LOW", None, None, 24, 0, None, None),
    }
    for tid, values in expected.items():
        r = got[tid]
        assert (r.priority, r.first_response_minutes, r.resolution_minutes, r.sla_target_hours,
                r.sla_breached_flag, r.customer_rating, r.feedback_sentiment) == values, tid
    nulls = [r for r in edge["fact"].collect() if r.ticket_id is None]
    assert len(nulls) == 1 and nulls[0].priority == "LOW" and nulls[0].sla_breached_flag == 1
    assert nulls[0].created_at == dt.datetime(2026, 1, 1)


def test_daily_values(edge):
    rows = [tuple(r) for r in edge["daily"].collect()]
    day = lambda n: dt.date(2026, 1, n)
    assert rows == [
        (day(1), 2, 1, 3, 15.005, 1440.0, 2, 5.0),
        (day(2), 1, 3, 2, None, None, 1, 3.0),
        (day(3), 2, 1, 2, 120.0, 60.0, 1, None),
        (day(4), 1, 0, 3, 60.0, None, 0, None),
        (day(5), 0, 0, 3, None, None, 0, None),
    ]


def test_team_names(edge):
    teams = {r.agent_id: r.team_name for r in edge["agents"].collect()}
    assert teams == {"A001": "TIER_1", "A002": "BILLING__OPS", "A003": "UNKNOWN"}
