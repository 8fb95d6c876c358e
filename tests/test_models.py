"""Model quality on held-out tickets, chosen by a fixed hash of the id."""

from __future__ import annotations

from supportlake import jobs


def test_scores_start_from_the_stored_fact(spark, sf0001):
    files = jobs.breach_risk_scores(spark, sf0001).inputFiles()
    assert any("/models/fact_tickets/" in f for f in files) and not any("raw_tickets" in f for f in files)
