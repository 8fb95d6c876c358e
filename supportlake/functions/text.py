"""Text normalisation for codes, team names and CSV null tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters that Python's str.strip() removes: Unicode
# White_Space (Java's (?U)\s) plus the four separators U+001C to U+001F.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Field values pandas reads as missing by default.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Field values that mark a missing value in dropped ticket CSV files.
TICKET_CSV_NULL_TOKENS = ("", "NA", "null", "N/A", "None", "NaN", "#N/A")

UNKNOWN = "UNKNOWN"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def lower_then_upper(c: Column) -> Column:
    """Lower-case then upper-case with full Unicode case mapping, as Python's
    ``str.lower().upper()``.  That never yields U+0130 (it lower-cases to
    ``i`` plus U+0307, which upper-cases to ``I`` plus U+0307); a case mapping
    that recomposes the pair is undone so the result does not depend on the
    session's case-mapping setting."""
    return F.regexp_replace(F.upper(F.lower(c)), "\u0130", "I\u0307")


def normalize_code(c: Column) -> Column:
    """Priority, status, sentiment or channel code: stripped, lower- then
    upper-cased; NULL becomes UNKNOWN.  No value is mapped or rejected, so
    ``p1`` gives ``P1`` and blank text gives the empty string."""
    return F.coalesce(lower_then_upper(strip_space(c)), F.lit(UNKNOWN))


def normalize_team_name(c: Column) -> Column:
    """Team name: stripped, upper-cased, each inner space turned into ``_``;
    NULL becomes UNKNOWN.  Inner tabs stay, two spaces give two underscores."""
    return F.coalesce(F.translate(F.upper(strip_space(c)), " ", "_"), F.lit(UNKNOWN))


def null_if_token(c: Column, tokens: tuple[str, ...]) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text."""
    return F.when(~c.isin(*tokens), c)
