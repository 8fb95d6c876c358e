"""Column expressions used across the helpdesk tables.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` so the work stays inside whole-stage code
generation; none of them is a Python UDF.
"""

from supportlake.functions.text import (
    PANDAS_NULL_TOKENS,
    TICKET_CSV_NULL_TOKENS,
    normalize_code,
    normalize_team_name,
    null_if_token,
    strip_space,
)
from supportlake.functions.time import (
    age_hours,
    calendar_parts,
    elapsed_micros,
    ntz_literal,
    parse_strict_timestamp,
    rounded_minutes,
    to_day,
)
from supportlake.functions.sla import business_day_flag, null_if_negative, sla_breach_flag
from supportlake.functions.kpis import (
    KPI_COLUMNS,
    PARTIAL_COLUMNS,
    kpi_aggregates,
    kpi_partials,
    kpis_from_partials,
    mean_of,
)

__all__ = [
    "PANDAS_NULL_TOKENS", "TICKET_CSV_NULL_TOKENS", "normalize_code", "normalize_team_name",
    "null_if_token", "strip_space", "age_hours", "calendar_parts", "elapsed_micros",
    "ntz_literal", "parse_strict_timestamp", "rounded_minutes", "to_day",
    "business_day_flag", "null_if_negative", "sla_breach_flag", "kpi_aggregates",
    "KPI_COLUMNS", "PARTIAL_COLUMNS", "kpi_partials", "kpis_from_partials", "mean_of",
]
