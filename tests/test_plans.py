"""Plan properties that matter at scale: dedup limits rows before the
shuffle, scans read only the columns a query needs, and the table builds
stay on JVM operators."""

from __future__ import annotations

import re

from supportlake import jobs


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = _formatted(spark, jobs.model(spark, sf001).tickets_clean)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_daily_fact_reads_only_needed_ticket_columns(spark, sf001):
    plan = _formatted(spark, jobs.model(spark, sf001).fct_support_daily)
    schemas = re.findall(r"raw_tickets\.parquet\]\nReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 7 for s in schemas)
    assert all("customer_id" not in s and "source_file" not in s for s in schemas)


def test_table_builds_use_no_python(spark, sf001):
    m = jobs.model(spark, sf001)
    for df in (m.tickets_clean, m.agents_clean, m.surveys_clean, m.calendar_clean, m.fact_tickets,
               m.fct_support_daily):
        plan = _formatted(spark, df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "NestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    from supportlake.sources.tables import RawTables
    df = RawTables(spark, sf001).tickets.where(F.col("batch_id") == 5).select("ticket_id")
    plan = _formatted(spark, df)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,5)]" in plan


def test_agent_backlog_sums_dates_where_an_agents_counts_are(spark, sf001):
    plan = _formatted(spark, jobs.agent_backlog_daily(spark, sf001))
    assert "hashpartitioning(agent_id" in plan and not re.search(r"hashpartitioning\(calendar_date#\d+, agent_id", plan)
