"""Declared schemas of the raw, staging and mart tables.

Every column is nullable, as in the landing system; keys are checked by the
quality reports rather than declared.  Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, D, DBL = T.TimestampNTZType(), T.DateType(), T.DoubleType()
MINUTES = T.DecimalType(12, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("ingestion_ts", TS), ("source_file", S), ("batch_id", I), ("row_seq", L))

TICKET_DATA = (
    ("ticket_id", S), ("customer_id", S), ("department_id", S), ("agent_id", S),
    ("created_at", TS), ("first_response_at", TS), ("resolved_at", TS),
    ("priority", S), ("status", S), ("channel", S), ("issue_type", S),
)
AGENT_DATA = (
    ("agent_id", S), ("agent_name", S), ("team_name", S), ("manager_name", S),
    ("location", S), ("active_flag", B), ("hire_date", D),
)
DEPARTMENT_DATA = (("department_id", S), ("department_name", S), ("sla_hours", I))
CALENDAR_DATA = (("calendar_date", D), ("is_weekend", B), ("is_holiday", B), ("holiday_name", S))
SURVEY_DATA = (
    ("survey_id", S), ("ticket_id", S), ("customer_rating", I),
    ("feedback_sentiment", S), ("submitted_at", TS),
)

RAW = {
    "raw_tickets": struct(*TICKET_DATA, *AUDIT),
    "raw_agents": struct(*AGENT_DATA, *AUDIT),
    "raw_departments": struct(*DEPARTMENT_DATA, *AUDIT),
    "raw_calendar": struct(*CALENDAR_DATA, *AUDIT),
    "raw_surveys": struct(*SURVEY_DATA, *AUDIT),
}

SURVEY_PAYLOADS = struct(("payload_id", L), ("endpoint", S), ("fetched_at", TS),
                         ("http_status", I), ("body", S))
TICKET_CSV_LINES = struct(("file_name", S), ("line_no", L), ("line", S))
TICKET_TRANSFERS = struct(("transfer_id", L), ("ticket_id", S), ("from_agent_id", S), ("to_agent_id", S), ("transferred_at", TS))
LANDING = {"survey_payloads": SURVEY_PAYLOADS, "ticket_csv_lines": TICKET_CSV_LINES, "ticket_transfers": TICKET_TRANSFERS}

LINEAGE = (("ingestion_ts", TS), ("source_file", S))

TICKETS_CLEAN = struct(
    *TICKET_DATA,
    ("first_response_minutes", MINUTES), ("resolution_minutes", MINUTES),
    ("sla_target_hours", I), ("sla_breached_flag", I),
)
AGENTS_CLEAN = struct(*AGENT_DATA, *LINEAGE)
DEPARTMENTS_CLEAN = struct(*DEPARTMENT_DATA, *LINEAGE)
SURVEYS_CLEAN = struct(*SURVEY_DATA, *LINEAGE)
CALENDAR_CLEAN = struct(
    *CALENDAR_DATA, ("day_of_week", S), ("month_num", I), ("year_num", I),
    ("business_day_flag", B), *LINEAGE,
)
STAGING = {
    "tickets_clean": TICKETS_CLEAN,
    "agents_clean": AGENTS_CLEAN,
    "departments_clean": DEPARTMENTS_CLEAN,
    "surveys_clean": SURVEYS_CLEAN,
    "calendar_clean": CALENDAR_CLEAN,
}

DIM_AGENTS = struct(*AGENT_DATA)
DIM_DEPARTMENTS = struct(*DEPARTMENT_DATA)
DIM_CALENDAR = struct(
    ("calendar_date", D), ("day_of_week", S), ("month_num", I), ("year_num", I),
    ("is_weekend", B), ("is_holiday", B), ("holiday_name", S), ("business_day_flag", B),
)
FACT_TICKETS = struct(
    *TICKET_DATA[:7], ("created_date", D), ("resolved_date", D), *TICKET_DATA[7:],
    ("first_response_minutes", MINUTES), ("resolution_minutes", MINUTES),
    ("sla_target_hours", I), ("sla_breached_flag", I),
    ("customer_rating", I), ("feedback_sentiment", S),
)
FCT_SUPPORT_DAILY = struct(
    ("support_date", D), ("tickets_created", L), ("tickets_resolved", L), ("open_backlog", L),
    ("avg_first_response_minutes", DBL), ("avg_resolution_minutes", DBL),
    ("sla_breach_count", L), ("avg_customer_rating", DBL),
)
MARTS = {
    "dim_agents": DIM_AGENTS,
    "dim_departments": DIM_DEPARTMENTS,
    "dim_calendar": DIM_CALENDAR,
    "fact_tickets": FACT_TICKETS,
    "fct_support_daily": FCT_SUPPORT_DAILY,
}

QUALITY_REPORT = struct(("check_name", S), ("violations", L))
SCHEMA_TEST_REPORT = struct(("model", S), ("column_name", S), ("test", S), ("failures", L))


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
