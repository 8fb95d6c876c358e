"""Results do not depend on the session time zone: timestamps carry no
zone and every date and hour is taken from the wall-clock fields."""

from __future__ import annotations

from supportlake import jobs
from tests.helpers import spark_rows


def test_results_ignore_session_time_zone(spark, sf0001):
    names = ["fct_support_daily", "ticket_arrival_heatmap", "stream_hourly_channel_volume", "open_ticket_aging",
             "land_ticket_csv", "calendar_spine"]
    before = {n: spark_rows(getattr(jobs, n)(spark, sf0001)) for n in names}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Europe/Berlin", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {n: spark_rows(getattr(jobs, n)(spark, sf0001)) for n in names} == before, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_results_ignore_ansi_mode(spark, sf0001):
    names = ["stage_tickets", "fct_support_daily", "land_ticket_csv", "land_survey_feed", "sla_by_department"]
    before = {n: spark_rows(getattr(jobs, n)(spark, sf0001)) for n in names}
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if original == "true" else "true")
        assert {n: spark_rows(getattr(jobs, n)(spark, sf0001)) for n in names} == before
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)
