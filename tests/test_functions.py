"""Column functions on small rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from supportlake.functions import (
    normalize_code,
    normalize_team_name,
    ntz_literal,
    parse_strict_timestamp,
    rounded_minutes,
    sla_breach_flag,
    strip_space,
)


def test_normalisers_follow_python_strip_lower_upper(spark):
    values = [" urgent\t", "p1", "", "  ", None, "İ̇urgent", "ＨＩＧＨ", "POSİTİVE", "\x1chigh　", "mixed"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(normalize_code(F.col("v")).alias("c")).collect()]
    want = ["UNKNOWN" if v is None else v.strip().lower().upper() for v in values]
    assert got == want


def test_team_names(spark):
    values = [" Tier 1 ", "Billing  Ops", None, "Escalations\t", "Fraüd Review", "a\tb"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(normalize_team_name(F.col("v")).alias("c")).collect()]
    assert got == ["UNKNOWN" if v is None else v.strip().upper().replace(" ", "_") for v in values]
    assert [r.s for r in df.select(strip_space(F.col("v")).alias("s")).collect()][0] == "Tier 1"


def test_rounding_is_half_away_from_zero_on_exact_micros(spark):
    micros = [300_000, 299_999, 6_000, 5_999, 0, -1, None, 86_400_000_000, 3_000]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = [r.x for r in df.select(rounded_minutes(F.col("m")).alias("x")).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   None, None, Decimal("1440.00"), Decimal("0.00")]


def test_strict_timestamps(spark):
    texts = ["2025-10-28 22:55:34.940230", "2025-10-28T22:55:34", "2025-10-28", "2025-02-30 10:00:00",
             "28/10/2025 14:36", "2025-10-28 25:00:00", "", None, "2025-10-28 22:55", " 2025-10-28"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_strict_timestamp(F.col("t")).alias("x")).collect()]
    assert got == [dt.datetime(2025, 10, 28, 22, 55, 34, 940230), dt.datetime(2025, 10, 28, 22, 55, 34),
                   dt.datetime(2025, 10, 28), None, None, None, None, None, None, None]


def test_breach_flag_is_strict_and_never_null(spark):
    rows = [
        (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 9), 24),
        (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 9, 0, 0, 1), 24),
        (dt.datetime(2026, 1, 1, 9), None, 24),
        (None, None, 24),
        (dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 1), 0),
        (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 0, 1), -8),
    ]
    df = spark.createDataFrame(rows, "c timestamp_ntz, r timestamp_ntz, h int")
    minutes = rounded_minutes(F.timestamp_diff("MICROSECOND", F.col("c"), F.col("r")))
    flag = sla_breach_flag(F.col("c"), F.col("r"), minutes, F.col("h"), ntz_literal("2026-01-05 12:00:00"))
    assert [r.f for r in df.select(flag.alias("f")).collect()] == [0, 1, 1, 0, 0, 1]
