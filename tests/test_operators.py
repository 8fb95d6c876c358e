"""Operators against brute-force versions on small built rows and on the
input tables."""

from __future__ import annotations

import math
import random

from supportlake import jobs
from supportlake.operators.dedup import keep_last
from supportlake.operators.percentiles import nearest_rank
from supportlake.sources.tables import RawTables


def test_keep_last_is_idempotent_and_partition_independent(spark, sf001):
    raw = RawTables(spark, sf001).tickets
    once = keep_last(raw, ["ticket_id"])
    twice = keep_last(once, ["ticket_id"])
    spread = keep_last(raw.repartition(17, "row_seq"), ["ticket_id"])
    key = ["ticket_id", "batch_id", "row_seq"]
    a = sorted((tuple(r) for r in once.select(*key).collect()), key=str)
    assert a == sorted((tuple(r) for r in twice.select(*key).collect()), key=str)
    assert a == sorted((tuple(r) for r in spread.select(*key).collect()), key=str)
    assert once.count() == raw.select("ticket_id").distinct().count()


def test_keep_last_with_a_hot_key(spark):
    rows = [("hot", 1, i, f"v{i}") for i in range(5000)] + [(None, 1, 1, "n1"), (None, 2, 0, "n2"), ("x", 1, 3, "x")]
    df = spark.createDataFrame(rows, "k string, batch_id int, row_seq long, v string").repartition(8)
    got = {r.k: r.v for r in keep_last(df, ["k"]).collect()}
    assert got == {"hot": "v4999", None: "n2", "x": "x"}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if n is not None and e[0] is not None and e[1] is not None and e[0] != e[1]}
    return {n: find(n) for n in nodes}


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(5)
    rows = [("g1", rng.randint(0, 50)) for _ in range(333)] + [("g2", 7)] + [(None, v) for v in (3, 1, 2, 2)]
    rows += [("g3", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p_0, r.p_1) for r in nearest_rank(df, "g", "v", (0.5, 0.9)).collect()}
    for g in ("g1", "g2", None):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        pick = lambda p: values[math.ceil(p * n) - 1]
        assert got[g] == (n, pick(0.5), pick(0.9))
    assert "g3" not in got


def test_backlog_sweep_equals_explode(spark, sf001):
    daily = {r.support_date: r.open_backlog for r in jobs.fct_support_daily(spark, sf001).collect()}
    days = jobs.open_ticket_days(spark, sf001).groupBy("calendar_date").count().collect()
    exploded = {r.calendar_date: r["count"] for r in days}
    assert {d: c for d, c in daily.items() if c} == exploded
