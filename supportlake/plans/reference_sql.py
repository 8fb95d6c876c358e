"""Plain SQL statements of the staging tables and marts, for DuckDB.

They restate what the Spark plans compute in the most direct form (for
example the backlog as a range join of dates to tickets), over the raw tables
registered as views under their own names.  The tests compare the Spark
results with them.  ``with_marts(select)`` prefixes a final query with the
common table expressions of every staging table and mart.
"""

from __future__ import annotations

# Characters Python's str.strip() removes, as an RE2 class.
_SPACE = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def code_sql(expr: str) -> str:
    # U+0130 lower-cases to "i" plus U+0307 under full Unicode case mapping.
    return f"coalesce(upper(lower(replace({strip_sql(expr)}, chr(304), 'i' || chr(775)))), 'UNKNOWN')"


def team_sql(expr: str) -> str:
    return f"coalesce(replace(upper({strip_sql(expr)}), ' ', '_'), 'UNKNOWN')"


def minutes_sql(start: str, end: str) -> str:
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return (f"CASE WHEN {micros} >= 0 THEN CAST(CAST(({micros} + 300000) // 600000 AS DECIMAL(18,0)) * 0.01 "
            f"AS DECIMAL(12,2)) END")


def latest_sql(table: str, key: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY batch_id DESC, row_seq DESC) = 1)")


AS_OF = "TIMESTAMP '2025-11-01 00:00:00'"

STAGING_CTES = f"""
departments_clean AS (
  SELECT department_id, department_name, coalesce(sla_hours, 0) AS sla_hours, ingestion_ts, source_file
  FROM {latest_sql('raw_departments', 'department_id')}
),
agents_clean AS (
  SELECT agent_id, agent_name, {team_sql('team_name')} AS team_name, manager_name, location,
         active_flag, hire_date, ingestion_ts, source_file
  FROM {latest_sql('raw_agents', 'agent_id')}
),
surveys_clean AS (
  SELECT survey_id, ticket_id, customer_rating, {code_sql('feedback_sentiment')} AS feedback_sentiment,
         submitted_at, ingestion_ts, source_file
  FROM {latest_sql('raw_surveys', 'survey_id')}
  WHERE customer_rating BETWEEN 1 AND 5
),
calendar_clean AS (
  SELECT calendar_date, is_weekend, is_holiday, holiday_name, dayname(calendar_date) AS day_of_week,
         CAST(month(calendar_date) AS INTEGER) AS month_num, CAST(year(calendar_date) AS INTEGER) AS year_num,
         NOT coalesce(is_weekend, false) AND NOT coalesce(is_holiday, false) AS business_day_flag,
         ingestion_ts, source_file
  FROM {latest_sql('raw_calendar', 'calendar_date')}
),
tickets_joined AS (
  SELECT t.*, CAST(coalesce(d.sla_hours, 0) AS INTEGER) AS sla_target_hours,
         {minutes_sql('t.created_at', 't.first_response_at')} AS first_response_minutes,
         {minutes_sql('t.created_at', 't.resolved_at')} AS resolution_minutes
  FROM {latest_sql('raw_tickets', 'ticket_id')} t
  LEFT JOIN departments_clean d ON t.department_id IS NOT DISTINCT FROM d.department_id
),
tickets_clean AS (
  SELECT ticket_id, customer_id, department_id, agent_id, created_at, first_response_at, resolved_at,
         {code_sql('priority')} AS priority, {code_sql('status')} AS status, channel, issue_type,
         first_response_minutes, resolution_minutes, sla_target_hours,
         CASE WHEN (resolution_minutes IS NOT NULL
                    AND epoch_us(resolved_at) - epoch_us(created_at) > sla_target_hours * 3600000000)
                OR (resolved_at IS NULL AND created_at IS NOT NULL
                    AND epoch_us({AS_OF}) - epoch_us(created_at) > sla_target_hours * 3600000000)
              THEN 1 ELSE 0 END AS sla_breached_flag
  FROM tickets_joined
)"""

MART_CTES = f"""{STAGING_CTES},
dim_agents AS (
  SELECT agent_id, agent_name, team_name, manager_name, location, active_flag, hire_date FROM agents_clean
),
dim_departments AS (SELECT department_id, department_name, sla_hours FROM departments_clean),
dim_calendar AS (
  SELECT calendar_date, day_of_week, month_num, year_num, is_weekend, is_holiday, holiday_name,
         business_day_flag FROM calendar_clean
),
fact_tickets AS (
  SELECT ticket_id, customer_id, department_id, agent_id, created_at, first_response_at, resolved_at,
         created_at::DATE AS created_date, resolved_at::DATE AS resolved_date, priority, status, channel, issue_type,
         first_response_minutes, resolution_minutes, sla_target_hours, sla_breached_flag,
         (SELECT max(v.customer_rating) FROM surveys_clean v WHERE v.ticket_id = t.ticket_id) AS customer_rating,
         (SELECT max(v.feedback_sentiment) FROM surveys_clean v WHERE v.ticket_id = t.ticket_id) AS feedback_sentiment
  FROM tickets_clean t
),
-- every date meets every ticket; the filters say which tickets each measure counts
fct_support_daily AS (
  SELECT d AS support_date,
         count(DISTINCT ticket_id) FILTER (created_date = d) AS tickets_created,
         count(DISTINCT ticket_id) FILTER (resolved_date = d) AS tickets_resolved,
         count(DISTINCT ticket_id) FILTER (created_date <= d AND coalesce(resolved_date > d, TRUE)) AS open_backlog,
         avg(first_response_minutes) FILTER (created_date = d) AS avg_first_response_minutes,
         avg(resolution_minutes) FILTER (created_date = d) AS avg_resolution_minutes,
         coalesce(sum(sla_breached_flag) FILTER (created_date = d), 0)::BIGINT AS sla_breach_count,
         avg(customer_rating) FILTER (created_date = d) AS avg_customer_rating
  FROM (SELECT calendar_date AS d FROM dim_calendar) LEFT JOIN fact_tickets ON TRUE
  GROUP BY d
)"""


def with_marts(select: str) -> str:
    """A complete statement: every staging and mart CTE, then ``select``
    (which may open with its own ``WITH`` list)."""
    body = select.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {MART_CTES},\n{body[5:]}"
    return f"WITH {MART_CTES}\n{body}"


STAGE_TICKETS_SQL = with_marts("SELECT * FROM tickets_clean")
STAGE_AGENTS_SQL = with_marts("SELECT * FROM agents_clean")
STAGE_DEPARTMENTS_SQL = with_marts("SELECT * FROM departments_clean")
STAGE_SURVEYS_SQL = with_marts("SELECT * FROM surveys_clean")
STAGE_CALENDAR_SQL = with_marts("SELECT * FROM calendar_clean")
DIM_AGENTS_SQL = with_marts("SELECT * FROM dim_agents")
DIM_DEPARTMENTS_SQL = with_marts("SELECT * FROM dim_departments")
DIM_CALENDAR_SQL = with_marts("SELECT * FROM dim_calendar")
FACT_TICKETS_SQL = with_marts("SELECT * FROM fact_tickets")
FCT_SUPPORT_DAILY_SQL = with_marts("SELECT * FROM fct_support_daily ORDER BY support_date")


def _kpis(prefix: str = "") -> str:
    p = prefix
    return f"""count(DISTINCT {p}ticket_id) AS tickets,
         count(DISTINCT CASE WHEN {p}resolved_at IS NOT NULL THEN {p}ticket_id END) AS resolved_tickets,
         sum({p}first_response_minutes)::DOUBLE / nullif(count({p}first_response_minutes), 0) AS avg_first_response_minutes,
         sum({p}resolution_minutes)::DOUBLE / nullif(count({p}resolution_minutes), 0) AS avg_resolution_minutes,
         CAST(coalesce(sum({p}sla_breached_flag), 0) AS BIGINT) AS sla_breach_count,
         coalesce(sum({p}sla_breached_flag), 0)::DOUBLE / count(*) AS sla_breach_rate,
         sum({p}customer_rating)::DOUBLE / nullif(count({p}customer_rating), 0) AS avg_customer_rating"""


SLA_BY_DEPARTMENT_SQL = with_marts(f"""
SELECT f.department_id, d.department_name, d.sla_hours, {_kpis('f.')}
FROM fact_tickets f LEFT JOIN dim_departments d ON f.department_id = d.department_id
GROUP BY f.department_id, d.department_name, d.sla_hours""")

AGENT_PERFORMANCE_SQL = with_marts(f"""
SELECT f.agent_id, a.agent_name, a.team_name, {_kpis('f.')}
FROM fact_tickets f LEFT JOIN dim_agents a ON f.agent_id = a.agent_id
GROUP BY f.agent_id, a.agent_name, a.team_name""")

TEAM_PERFORMANCE_SQL = with_marts(f"""
SELECT a.team_name, count(DISTINCT f.agent_id) AS agents, {_kpis('f.')}
FROM fact_tickets f LEFT JOIN dim_agents a ON f.agent_id = a.agent_id
GROUP BY a.team_name""")

AGENT_TENURE_KPIS_SQL = with_marts(f"""
SELECT CASE WHEN a.hire_date IS NULL OR a.hire_date > DATE '2025-11-01' THEN 'unknown'
            WHEN DATE '2025-11-01' - a.hire_date < 365 THEN 'under_1y'
            WHEN DATE '2025-11-01' - a.hire_date < 1095 THEN '1_3y' ELSE '3y_plus' END AS tenure_band,
       {_kpis('f.')}
FROM fact_tickets f LEFT JOIN dim_agents a ON f.agent_id = a.agent_id
GROUP BY 1""")

BUSINESS_DAY_PATTERNS_SQL = with_marts(f"""
SELECT c.business_day_flag, count(DISTINCT f.created_date) AS day_count, {_kpis('f.')}
FROM fact_tickets f LEFT JOIN dim_calendar c ON f.created_date = c.calendar_date
GROUP BY c.business_day_flag""")

RESPONSE_TIME_SUMMARY_SQL = with_marts(f"SELECT {_kpis()} FROM fact_tickets")

CSAT_BREAKDOWN_SQL = with_marts("""
SELECT feedback_sentiment, count(*) AS rated_tickets,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share, avg(customer_rating) AS avg_rating
FROM fact_tickets WHERE customer_rating IS NOT NULL GROUP BY 1""")

CHANNEL_ISSUE_DISTRIBUTION_SQL = with_marts("""
SELECT 'by_channel_issue' AS grouping_level, channel, issue_type, count(*) AS tickets,
       count(*)::DOUBLE / (SELECT count(*) FROM fact_tickets) AS share FROM fact_tickets GROUP BY 2, 3
UNION ALL
SELECT 'by_channel', channel, NULL, count(*), count(*)::DOUBLE / (SELECT count(*) FROM fact_tickets)
FROM fact_tickets GROUP BY 2
UNION ALL
SELECT 'by_issue', NULL, issue_type, count(*), count(*)::DOUBLE / (SELECT count(*) FROM fact_tickets)
FROM fact_tickets GROUP BY 3
UNION ALL
SELECT 'total', NULL, NULL, count(*), 1.0 FROM fact_tickets""")

CUSTOMER_TICKET_SUMMARY_SQL = with_marts("""
SELECT customer_id, count(*) AS tickets, count(*) FILTER (WHERE resolved_at IS NULL) AS open_tickets,
       CAST(sum(sla_breached_flag) AS BIGINT) AS sla_breach_count, avg(customer_rating) AS avg_customer_rating,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM fact_tickets WHERE ticket_id IS NOT NULL GROUP BY 1""")

SURVEY_RESPONSE_RATE_SQL = with_marts("""
SELECT department_id, channel, count(*) AS resolved_tickets, count(customer_rating) AS rated_tickets,
       count(customer_rating)::DOUBLE / count(*) AS response_rate
FROM fact_tickets WHERE ticket_id IS NOT NULL AND resolved_at IS NOT NULL GROUP BY 1, 2""")

TICKET_ARRIVAL_HEATMAP_SQL = with_marts(f"""
SELECT dayname(created_at) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour_of_day,
       {code_sql('channel')} AS channel, count(*) AS tickets
FROM fact_tickets WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3""")

DEPARTMENT_MONTHLY_ROLLUP_SQL = with_marts("""
SELECT CASE WHEN grouping(department_id, created_month) = 0 THEN 'month'
            WHEN grouping(department_id, created_month) = 1 THEN 'department' ELSE 'total' END AS grouping_level,
       department_id, created_month, count(DISTINCT ticket_id) AS tickets,
       CAST(sum(sla_breached_flag) AS BIGINT) AS breaches, sum(sla_breached_flag)::DOUBLE / count(*) AS breach_rate,
       sum(resolution_minutes)::DOUBLE / nullif(count(resolution_minutes), 0) AS avg_resolution_minutes
FROM (SELECT *, CAST(date_trunc('month', created_date) AS DATE) AS created_month FROM fact_tickets
      WHERE created_date IS NOT NULL)
GROUP BY ROLLUP (department_id, created_month)""")

OPEN_TICKET_AGING_SQL = with_marts(f"""
SELECT department_id,
       CASE WHEN age < 24 * 3600000000 THEN '0-24h' WHEN age < 72 * 3600000000 THEN '24-72h'
            WHEN age < 168 * 3600000000 THEN '3-7d' ELSE '7d+' END AS age_bucket,
       count(*) AS open_tickets, count(*) FILTER (WHERE sla_breached_flag = 1) AS breached
FROM (SELECT *, epoch_us({AS_OF}) - epoch_us(created_at) AS age FROM fact_tickets
      WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL AND resolved_at IS NULL)
GROUP BY 1, 2""")

INACTIVE_AGENT_ASSIGNMENTS_SQL = with_marts("""
SELECT f.ticket_id, f.agent_id, a.team_name, f.created_at
FROM fact_tickets f JOIN dim_agents a ON f.agent_id = a.agent_id
WHERE f.resolved_at IS NULL AND a.active_flag = false""")

TOP_BREACHING_AGENTS_PER_TEAM_SQL = with_marts("""
SELECT team_name, CAST(team_rank AS INTEGER) AS team_rank, agent_id, sla_breach_count, tickets FROM (
  SELECT a.team_name, f.agent_id, CAST(sum(f.sla_breached_flag) AS BIGINT) AS sla_breach_count,
         count(DISTINCT f.ticket_id) AS tickets,
         row_number() OVER (PARTITION BY a.team_name ORDER BY sum(f.sla_breached_flag) DESC, f.agent_id) AS team_rank
  FROM fact_tickets f JOIN dim_agents a ON f.agent_id = a.agent_id
  WHERE f.agent_id IS NOT NULL GROUP BY a.team_name, f.agent_id)
WHERE team_rank <= 3""")

REPEAT_CONTACT_CUSTOMERS_SQL = with_marts("""
WITH t AS (SELECT * FROM fact_tickets WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL
           AND issue_type IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT t.customer_id, t.issue_type, t.ticket_id,
             EXISTS (SELECT 1 FROM t p WHERE p.customer_id = t.customer_id AND p.issue_type = t.issue_type
                     AND p.ticket_id <> t.ticket_id
                     AND (p.created_at < t.created_at OR (p.created_at = t.created_at AND p.ticket_id < t.ticket_id))
                     AND epoch_us(t.created_at) - epoch_us(p.created_at) <= 168 * 3600000000) AS is_repeat
      FROM t)
SELECT customer_id, issue_type, count(*) AS tickets, count(*) FILTER (WHERE is_repeat) AS repeat_tickets
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_repeat) > 0""")

RESPONSE_TIME_PERCENTILES_SQL = with_marts("""
SELECT department_id, count(first_response_minutes) AS n_response,
       quantile_disc(first_response_minutes, 0.5) AS p50_first_response_minutes,
       quantile_disc(first_response_minutes, 0.9) AS p90_first_response_minutes,
       count(resolution_minutes) AS n_resolution,
       quantile_disc(resolution_minutes, 0.5) AS p50_resolution_minutes,
       quantile_disc(resolution_minutes, 0.9) AS p90_resolution_minutes
FROM fact_tickets GROUP BY 1""")

APPROX_DAILY_DISTINCT_CUSTOMERS_SQL = with_marts("""
SELECT created_date, count(DISTINCT ticket_id) AS tickets, count(DISTINCT customer_id) AS customers_estimate
FROM fact_tickets WHERE created_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""")

OPEN_TICKET_DAYS_SQL = with_marts("""
SELECT c.calendar_date, f.ticket_id, f.department_id, f.agent_id
FROM dim_calendar c JOIN fact_tickets f
  ON f.created_date <= c.calendar_date AND (f.resolved_date IS NULL OR f.resolved_date > c.calendar_date)
WHERE f.ticket_id IS NOT NULL""")

DEPARTMENT_BACKLOG_DAILY_SQL = with_marts("""
WITH depts AS (SELECT DISTINCT department_id FROM fact_tickets)
SELECT c.calendar_date, d.department_id, dd.department_name,
       count(DISTINCT f.ticket_id) AS open_backlog,
       count(DISTINCT CASE WHEN f.sla_breached_flag = 1 THEN f.ticket_id END) AS open_breached
FROM dim_calendar c CROSS JOIN depts d
LEFT JOIN fact_tickets f ON f.department_id IS NOT DISTINCT FROM d.department_id AND f.ticket_id IS NOT NULL
  AND f.created_date <= c.calendar_date AND (f.resolved_date IS NULL OR f.resolved_date > c.calendar_date)
LEFT JOIN dim_departments dd ON dd.department_id = d.department_id
GROUP BY 1, 2, 3""")

AGENT_BACKLOG_DAILY_SQL = with_marts("""
SELECT c.calendar_date, f.agent_id, count(*) AS open_tickets, min(f.created_at) AS oldest_created_at
FROM dim_calendar c JOIN fact_tickets f
  ON f.created_date <= c.calendar_date AND (f.resolved_date IS NULL OR f.resolved_date > c.calendar_date)
WHERE f.ticket_id IS NOT NULL GROUP BY 1, 2""")

ROLLING_BREACH_RATE_SQL = with_marts("""
SELECT a.support_date, CAST(coalesce(sum(b.sla_breach_count), 0) AS BIGINT) AS breaches_7d,
       CAST(coalesce(sum(b.tickets_created), 0) AS BIGINT) AS created_7d,
       sum(b.sla_breach_count)::DOUBLE / nullif(sum(b.tickets_created), 0) AS breach_rate_7d
FROM fct_support_daily a LEFT JOIN fct_support_daily b
  ON b.support_date BETWEEN a.support_date - 6 AND a.support_date
GROUP BY 1""")

SUPPORT_WEEKLY_ROLLUP_SQL = with_marts("""
SELECT CAST(date_trunc('week', support_date) AS DATE) AS week_start, count(*) AS day_count,
       CAST(sum(tickets_created) AS BIGINT) AS tickets_created, CAST(sum(tickets_resolved) AS BIGINT) AS tickets_resolved,
       CAST(sum(sla_breach_count) AS BIGINT) AS sla_breach_count, arg_max(open_backlog, support_date) AS end_backlog
FROM fct_support_daily GROUP BY 1""")

DAILY_VOLUME_ANOMALIES_SQL = with_marts("""
WITH h AS (
  SELECT a.support_date, a.tickets_created, count(b.support_date) AS history_days,
         avg(b.tickets_created::DOUBLE) AS baseline_mean, stddev_pop(b.tickets_created::DOUBLE) AS baseline_std
  FROM fct_support_daily a LEFT JOIN fct_support_daily b
    ON b.support_date BETWEEN a.support_date - 28 AND a.support_date - 1
  GROUP BY 1, 2)
SELECT *, CASE WHEN history_days >= 14 AND baseline_std <> 0
               THEN (tickets_created - baseline_mean) / baseline_std END AS z_score,
       coalesce(abs(CASE WHEN history_days >= 14 AND baseline_std <> 0
               THEN (tickets_created - baseline_mean) / baseline_std END) > 3, false) AS is_anomaly
FROM h""")

CALENDAR_COVERAGE_GAPS_SQL = with_marts("""
WITH span AS (SELECT min(calendar_date) AS lo, max(calendar_date) AS hi FROM calendar_clean),
days AS (SELECT CAST(d AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d)
         UNION SELECT created_date FROM fact_tickets WHERE created_date IS NOT NULL)
SELECT days.d AS missing_date,
       (SELECT count(DISTINCT ticket_id) FROM fact_tickets f WHERE f.created_date = days.d) AS tickets_created,
       days.d BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span) AS inside_range
FROM days WHERE days.d NOT IN (SELECT calendar_date FROM calendar_clean WHERE calendar_date IS NOT NULL)""")

CALENDAR_SPINE_SQL = with_marts("""
SELECT CAST(d AS DATE) AS calendar_date, isodow(d) >= 6 AS is_weekend,
       c.calendar_date IS NOT NULL AS is_holiday, c.holiday_name
FROM generate_series(DATE '2025-10-31' - 120, DATE '2025-10-31', INTERVAL 1 DAY) g(d)
LEFT JOIN (SELECT calendar_date, holiday_name FROM calendar_clean WHERE is_holiday) c
  ON c.calendar_date = CAST(g.d AS DATE)""")

QUALITY_REPORT_SQL = with_marts("""
SELECT 'duplicate_ticket_ids' AS check_name,
       (SELECT count(*) FROM (SELECT ticket_id FROM tickets_clean GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'null_ticket_ids', (SELECT count(*) FROM tickets_clean WHERE ticket_id IS NULL)
UNION ALL SELECT 'bad_first_response_times', (SELECT count(*) FROM tickets_clean WHERE first_response_minutes < 0)
UNION ALL SELECT 'bad_resolution_times', (SELECT count(*) FROM tickets_clean WHERE resolution_minutes < 0)
UNION ALL SELECT 'tickets_with_missing_agents',
  (SELECT count_if(agent_id IS NULL OR list_position(known, agent_id) IS NULL)
   FROM tickets_clean, (SELECT list(DISTINCT agent_id) AS known FROM agents_clean))
UNION ALL SELECT 'tickets_with_missing_departments',
  (SELECT count_if(department_id IS NULL OR list_position(known, department_id) IS NULL)
   FROM tickets_clean, (SELECT list(DISTINCT department_id) AS known FROM departments_clean))
UNION ALL SELECT 'invalid_survey_ratings', (SELECT count(*) FROM surveys_clean
  WHERE customer_rating NOT BETWEEN 1 AND 5)
UNION ALL SELECT 'invalid_sla_hours', (SELECT count(*) FROM departments_clean WHERE sla_hours <= 0)""")


def _not_null_unique(model: str, table: str, column: str) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test,
       (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS failures
UNION ALL SELECT '{model}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {column} FROM {table}
  WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"""


SCHEMA_TEST_REPORT_SQL = with_marts("\nUNION ALL ".join([
    _not_null_unique("stg_tickets", "tickets_clean", "ticket_id"),
    _not_null_unique("stg_agents", "agents_clean", "agent_id"),
    _not_null_unique("stg_departments", "departments_clean", "department_id"),
    _not_null_unique("fact_tickets", "fact_tickets", "ticket_id"),
    _not_null_unique("dim_calendar", "dim_calendar", "calendar_date"),
    """SELECT 'fact_tickets', 'agent_id', 'relationships', (SELECT count(*) FROM fact_tickets f
  WHERE f.agent_id IS NOT NULL AND f.agent_id NOT IN (SELECT agent_id FROM dim_agents WHERE agent_id IS NOT NULL))""",
    """SELECT 'fact_tickets', 'department_id', 'relationships', (SELECT count(*) FROM fact_tickets f
  WHERE f.department_id IS NOT NULL AND f.department_id NOT IN
  (SELECT department_id FROM dim_departments WHERE department_id IS NOT NULL))""",
]))

ORPHAN_FACT_ROWS_SQL = with_marts("""
SELECT ticket_id, 'agent' AS relationship, agent_id AS missing_value FROM fact_tickets
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM dim_agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT ticket_id, 'department', department_id FROM fact_tickets
WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT department_id FROM dim_departments WHERE department_id IS NOT NULL)""")

ORPHAN_SURVEYS_SQL = with_marts("""
SELECT survey_id, ticket_id, customer_rating, feedback_sentiment, submitted_at FROM surveys_clean s
WHERE s.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM tickets_clean t WHERE t.ticket_id = s.ticket_id)""")

SENTIMENT_RATING_CONFLICTS_SQL = with_marts("""
SELECT survey_id, ticket_id, customer_rating, feedback_sentiment FROM surveys_clean
WHERE (feedback_sentiment = 'POSITIVE' AND customer_rating <= 2)
   OR (feedback_sentiment = 'NEGATIVE' AND customer_rating >= 4)""")


def _dup_keys(table: str, raw: str, key_text: str) -> str:
    return f"""SELECT '{table}' AS table_name, {key_text} AS key_value, count(*) AS row_count,
       count(DISTINCT batch_id) AS batches FROM {raw} GROUP BY 2 HAVING count(*) > 1"""


DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL ".join([
    _dup_keys("tickets", "raw_tickets", "ticket_id"),
    _dup_keys("agents", "raw_agents", "agent_id"),
    _dup_keys("departments", "raw_departments", "department_id"),
    _dup_keys("calendar", "raw_calendar", "strftime(calendar_date, '%Y-%m-%d')"),
    _dup_keys("surveys", "raw_surveys", "survey_id"),
])


DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, batch_id, CAST(sum(c - 1) AS BIGINT) AS surplus_rows, count(*) AS distinct_repeated
FROM (SELECT *, count(*) OVER (PARTITION BY {cols}) AS c,
             row_number() OVER (PARTITION BY {cols}) AS k FROM {r}) x
WHERE c > 1 AND k = 1 GROUP BY batch_id"""
    for t, r, cols in (
        ("tickets", "raw_tickets", "ticket_id, customer_id, department_id, agent_id, created_at, first_response_at, "
         "resolved_at, priority, status, channel, issue_type, ingestion_ts, source_file, batch_id, row_seq"),
        ("agents", "raw_agents", "agent_id, agent_name, team_name, manager_name, location, active_flag, hire_date, "
         "ingestion_ts, source_file, batch_id, row_seq"),
        ("departments", "raw_departments", "department_id, department_name, sla_hours, ingestion_ts, source_file, "
         "batch_id, row_seq"),
        ("calendar", "raw_calendar", "calendar_date, is_weekend, is_holiday, holiday_name, ingestion_ts, source_file, "
         "batch_id, row_seq"),
        ("surveys", "raw_surveys", "survey_id, ticket_id, customer_rating, feedback_sentiment, submitted_at, "
         "ingestion_ts, source_file, batch_id, row_seq"),
    ))

LOAD_COUNTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, batch_id, source_file, count(*) AS row_count,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts FROM {r} GROUP BY 2, 3"""
    for t, r in (("tickets", "raw_tickets"), ("agents", "raw_agents"), ("departments", "raw_departments"),
                 ("calendar", "raw_calendar"), ("surveys", "raw_surveys")))

_RULES = f"""
SELECT t.ticket_id, list_sort(list_filter([
    CASE WHEN t.ticket_id IS NULL THEN 'null_ticket_id' END,
    CASE WHEN t.created_at IS NULL THEN 'null_created_at' END,
    CASE WHEN d.department_id IS NULL THEN 'unknown_department' END,
    CASE WHEN a.agent_id IS NULL THEN 'unknown_agent' END,
    CASE WHEN t.first_response_at < t.created_at THEN 'response_before_creation' END,
    CASE WHEN t.resolved_at < t.created_at THEN 'resolved_before_creation' END,
    CASE WHEN t.priority NOT IN ('LOW', 'MEDIUM', 'HIGH', 'URGENT') THEN 'unknown_priority' END,
    CASE WHEN (t.status IN ('RESOLVED', 'CLOSED') AND t.resolved_at IS NULL)
           OR (t.status IN ('OPEN', 'PENDING') AND t.resolved_at IS NOT NULL) THEN 'status_conflict' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM tickets_clean t
LEFT JOIN (SELECT DISTINCT department_id FROM departments_clean WHERE department_id IS NOT NULL) d
  ON t.department_id = d.department_id
LEFT JOIN (SELECT DISTINCT agent_id FROM agents_clean WHERE agent_id IS NOT NULL) a ON t.agent_id = a.agent_id"""

TICKET_VALIDATION_QUARANTINE_SQL = with_marts(f"SELECT * FROM ({_RULES}) WHERE len(reasons) > 0")

_VERSIONS = f"""SELECT DISTINCT ticket_id, batch_id, row_seq, agent_id, {code_sql('priority')} AS priority,
       {code_sql('status')} AS status, resolved_at FROM raw_tickets WHERE ticket_id IS NOT NULL"""

TICKET_VERSION_HISTORY_SQL = f"""
WITH v AS ({_VERSIONS}),
s AS (SELECT *, lag(row_seq) OVER w IS NULL
              OR lag(agent_id) OVER w IS DISTINCT FROM agent_id OR lag(priority) OVER w IS DISTINCT FROM priority
              OR lag(status) OVER w IS DISTINCT FROM status OR lag(resolved_at) OVER w IS DISTINCT FROM resolved_at
              AS is_start
      FROM v WINDOW w AS (PARTITION BY ticket_id ORDER BY batch_id, row_seq))
SELECT ticket_id, batch_id AS valid_from_batch, row_seq AS valid_from_seq,
       lead(batch_id) OVER w AS valid_to_batch, lead(batch_id) OVER w IS NULL AS is_current,
       agent_id, priority, status, resolved_at
FROM s WHERE is_start WINDOW w AS (PARTITION BY ticket_id ORDER BY batch_id, row_seq)"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH h AS ({TICKET_VERSION_HISTORY_SQL}),
m AS (SELECT ticket_id, lag(status) OVER w AS from_status, status AS to_status, lag(valid_from_seq) OVER w AS p
      FROM h WINDOW w AS (PARTITION BY ticket_id ORDER BY valid_from_batch, valid_from_seq))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets
FROM m WHERE p IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"""

AGENT_REASSIGNMENTS_SQL = """
WITH v AS (SELECT DISTINCT ticket_id, batch_id, row_seq, agent_id FROM raw_tickets WHERE ticket_id IS NOT NULL),
p AS (SELECT *, lag(agent_id) OVER w AS from_agent, lag(row_seq) OVER w AS prev_seq
      FROM v WINDOW w AS (PARTITION BY ticket_id ORDER BY batch_id, row_seq))
SELECT ticket_id, from_agent, agent_id AS to_agent, batch_id, row_seq FROM p
WHERE prev_seq IS NOT NULL AND from_agent IS DISTINCT FROM agent_id"""

AGENT_ROSTER_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT agent_id, batch_id, row_seq, {team_sql('team_name')} AS team_name, active_flag, location
           FROM raw_agents WHERE agent_id IS NOT NULL),
s AS (SELECT *, lag(row_seq) OVER w IS NULL OR lag(team_name) OVER w IS DISTINCT FROM team_name
              OR lag(active_flag) OVER w IS DISTINCT FROM active_flag
              OR lag(location) OVER w IS DISTINCT FROM location AS is_start
      FROM v WINDOW w AS (PARTITION BY agent_id ORDER BY batch_id, row_seq))
SELECT agent_id, batch_id AS valid_from_batch, row_seq AS valid_from_seq,
       lead(batch_id) OVER w AS valid_to_batch, lead(batch_id) OVER w IS NULL AS is_current,
       team_name, active_flag, location
FROM s WHERE is_start WINDOW w AS (PARTITION BY agent_id ORDER BY batch_id, row_seq)"""

LATE_TICKET_ARRIVALS_SQL = """
SELECT ticket_id, batch_id AS first_batch_id, created_at, ingestion_ts AS first_ingestion_ts,
       (epoch_us(ingestion_ts) - epoch_us(created_at)) / 3600000000.0 AS delay_hours
FROM (SELECT * FROM raw_tickets WHERE ticket_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY batch_id, row_seq) = 1)
WHERE created_at IS NOT NULL AND epoch_us(ingestion_ts) - epoch_us(created_at) > 48 * 3600000000"""

RELOAD_STAGING_SQL = with_marts("""
SELECT 'tickets_clean' AS table_name, count(*) AS row_count FROM tickets_clean
UNION ALL SELECT 'agents_clean', count(*) FROM agents_clean
UNION ALL SELECT 'departments_clean', count(*) FROM departments_clean
UNION ALL SELECT 'surveys_clean', count(*) FROM surveys_clean
UNION ALL SELECT 'calendar_clean', count(*) FROM calendar_clean""")

STREAM_TICKET_STATE_SQL = f"""
SELECT ticket_id, customer_id, department_id, agent_id, created_at, first_response_at, resolved_at, priority,
       status, channel, issue_type, batch_id, row_seq FROM {latest_sql('raw_tickets', 'ticket_id')}"""

STREAM_DAILY_CREATED_SQL = """
SELECT CAST(created_at AS DATE) AS created_date, count(DISTINCT ticket_id) AS tickets
FROM raw_tickets WHERE created_at IS NOT NULL AND ticket_id IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_CHANNEL_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS window_start, {code_sql('channel')} AS channel,
       count(DISTINCT ticket_id) AS tickets
FROM raw_tickets WHERE created_at IS NOT NULL AND ticket_id IS NOT NULL GROUP BY 1, 2"""

REOPENED_TICKETS_SQL = f"""
WITH h AS ({TICKET_VERSION_HISTORY_SQL}),
m AS (SELECT ticket_id, valid_from_batch, status,
             lag(status) OVER (PARTITION BY ticket_id ORDER BY valid_from_batch, valid_from_seq) AS prev
      FROM h)
SELECT ticket_id, count(*) AS reopen_count, min(valid_from_batch) AS first_reopen_batch FROM m
WHERE prev IN ('RESOLVED', 'CLOSED') AND status IN ('OPEN', 'PENDING', 'ON_HOLD') GROUP BY 1"""

FIRST_CONTACT_RESOLUTION_SQL = with_marts(f"""
WITH moved AS (SELECT DISTINCT ticket_id FROM ({AGENT_REASSIGNMENTS_SQL})
  WHERE from_agent IS NOT NULL AND to_agent IS NOT NULL)
SELECT department_id, channel, count(*) AS resolved_tickets,
       count(*) FILTER (WHERE ticket_id NOT IN (SELECT ticket_id FROM moved)) AS first_contact_tickets,
       (count(*) FILTER (WHERE ticket_id NOT IN (SELECT ticket_id FROM moved)))::DOUBLE / count(*) AS first_contact_rate
FROM fact_tickets WHERE ticket_id IS NOT NULL AND resolved_at IS NOT NULL GROUP BY 1, 2""")

AGENT_WORKLOAD_BALANCE_SQL = with_marts("""
WITH b AS (
  SELECT c.calendar_date, f.agent_id, count(*) AS open_tickets
  FROM dim_calendar c JOIN fact_tickets f
    ON f.created_date <= c.calendar_date AND (f.resolved_date IS NULL OR f.resolved_date > c.calendar_date)
  WHERE f.ticket_id IS NOT NULL AND f.agent_id IS NOT NULL GROUP BY 1, 2)
SELECT a.team_name, b.calendar_date, count(*) AS agents, CAST(sum(b.open_tickets) AS BIGINT) AS open_tickets,
       min(b.open_tickets) AS min_open, max(b.open_tickets) AS max_open,
       stddev_pop(b.open_tickets::DOUBLE) / nullif(avg(b.open_tickets::DOUBLE), 0) AS open_cv
FROM b LEFT JOIN dim_agents a ON b.agent_id = a.agent_id GROUP BY 1, 2""")

AGENT_HANDOFF_PATHS_SQL = f"""
WITH t AS (SELECT *, coalesce(resolved_at, {AS_OF}) AS span_end FROM {latest_sql('raw_tickets', 'ticket_id')} WHERE ticket_id IS NOT NULL),
m AS (SELECT DISTINCT * FROM ticket_transfers WHERE transferred_at IS NOT NULL AND ticket_id IN (SELECT ticket_id FROM t)),
f AS (SELECT ticket_id, arg_min(coalesce(from_agent_id, ''), (transferred_at, transfer_id)) AS holder FROM m GROUP BY 1),
h AS (SELECT ticket_id, CASE WHEN f.ticket_id IS NULL THEN agent_id ELSE nullif(f.holder, '') END AS agent_id, NULL::TIMESTAMP AS moved_at, -1 AS id
      FROM t LEFT JOIN f USING (ticket_id)
      UNION ALL SELECT ticket_id, to_agent_id, transferred_at, transfer_id FROM m),
s AS (SELECT * FROM h QUALIFY id = -1 OR agent_id IS DISTINCT FROM
        lag(agent_id) OVER (PARTITION BY ticket_id ORDER BY moved_at NULLS FIRST, id)),
b AS (SELECT s.*, span_end, CASE WHEN created_at <= span_end THEN
        CASE WHEN moved_at IS NULL OR moved_at < created_at THEN created_at WHEN moved_at > span_end THEN span_end ELSE moved_at END END AS started_at
      FROM s JOIN t USING (ticket_id))
SELECT ticket_id, row_number() OVER w AS position, agent_id, started_at,
       (epoch_us(coalesce(lead(started_at) OVER w, span_end)) - epoch_us(started_at)) / 3600000000.0 AS hours
FROM b WINDOW w AS (PARTITION BY ticket_id ORDER BY moved_at NULLS FIRST, id)"""

RESOLUTION_SURVIVAL_SQL = with_marts(f"""
WITH d AS (SELECT department_id, resolved_at, (epoch_us(coalesce(resolved_at, {AS_OF})) - epoch_us(created_at)) AS us
           FROM fact_tickets WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL),
a AS (SELECT department_id, resolved_at, us // 3600000000 AS age FROM d WHERE us >= 0),
e AS (SELECT department_id, age, count(*) AS resolved_tickets FROM a WHERE resolved_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT e.*, (SELECT count(*) FROM a WHERE a.department_id IS NOT DISTINCT FROM e.department_id AND a.age >= e.age) AS at_risk FROM e)
SELECT department_id, age AS age_hours, at_risk, resolved_tickets,
       product(1 - resolved_tickets / at_risk) OVER (PARTITION BY department_id ORDER BY age) AS open_share FROM r""")

BUSINESS_TIME_SLA_SQL = with_marts(f"""
WITH t AS (SELECT *, coalesce(resolved_at, {AS_OF}) AS span_end FROM fact_tickets WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL),
days AS (SELECT day FROM (SELECT unnest(generate_series((SELECT min(created_at)::DATE FROM t), (SELECT max(span_end)::DATE FROM t), INTERVAL 1 DAY)) AS day)
         LEFT JOIN dim_calendar c ON c.calendar_date = day::DATE
         WHERE CASE WHEN c.calendar_date IS NULL THEN isodow(day) < 6 ELSE coalesce(c.business_day_flag, false) END),
w AS (SELECT ticket_id, sum(epoch_us(least(span_end, day + INTERVAL 1 DAY)) - epoch_us(greatest(created_at, day))) AS us
      FROM t JOIN days ON day < span_end AND day + INTERVAL 1 DAY > created_at WHERE span_end >= created_at GROUP BY 1)
SELECT ticket_id, department_id, agent_id, CASE WHEN span_end >= created_at THEN coalesce(us, 0) / 3600000000.0 END AS business_hours, sla_target_hours,
       CASE WHEN span_end >= created_at AND coalesce(us, 0) > sla_target_hours * 3600000000 THEN 1 ELSE 0 END AS business_breached_flag, sla_breached_flag
FROM t LEFT JOIN w USING (ticket_id)""")
