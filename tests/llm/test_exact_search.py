"""Exact search against a comparison of all vectors, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.llm import exact_search
from supportlake.llm.jobs import stored

SCHEMA = "id bigint, vector array<bigint>, score string, cell string"


@pytest.mark.parametrize("cell, block, spread, most", [(20, 40, 1, 2), (1000, 50_000, 300, 2), (30, 70, 5, 2**24)])
def test_answers_match_a_comparison_of_all_vectors(spark, monkeypatch, cell, block, spread, most):
    """In few and many cells, split and whole, with vectors in clusters, a vector that a third of the rows share, and large numbers."""
    monkeypatch.setattr(exact_search, "CELL", cell)
    monkeypatch.setattr(exact_search, "BLOCK", block)
    rng = np.random.default_rng(cell)
    centres = rng.integers(-100, 100, (6, 8))
    vectors = [[int(x) * most // 2 for x in centres[i % 6] + rng.integers(-spread, spread + 1, 8)] for i in range(300)]
    vectors[100:200] = [vectors[0]] * 100
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[1]), (1000, None), (1001, []), (1002, [1] * 7), (1003, [None] * 8), (1004, [0] * 8)]
    df = spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA)
    got = exact_search.search(df, "id", "vector", F.col("id") % 7 == 0, 5, stored).orderBy("query_id", "rank").collect()
    known = dict(rows[:300]) | {1004: [0] * 8}
    want = []
    for query in (i for i in known if i % 7 == 0):
        scores = [(-sum(a * b for a, b in zip(known[query], v)), i) for i, v in known.items() if i != query]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    assert [tuple(row) for row in got] == want


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [3, 4], "", ""), (2, [1, 0], "", "")], SCHEMA)
    assert [tuple(row) for row in exact_search.search(few, "id", "vector", F.col("id") == 1, 5, stored).collect()] == [(1, 1, 2, 3)]
    assert exact_search.search(few.where("id > 2"), "id", "vector", F.lit(True), 5, stored).count() == 0
