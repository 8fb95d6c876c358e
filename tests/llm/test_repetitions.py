"""Periodic runs against a comparison of all periods, on texts made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from supportlake.llm.repetitions import repetitions


def expected(text):
    words = (text or "").encode().split()
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                runs.setdefault((start, end + period), period)
            start = max(end, start + 1)
    gone = {i for (start, end), period in runs.items() for i in range(start + period, end)}
    return sorted((start, end - start, period) for (start, end), period in runs.items()), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_runs_match_a_comparison_of_all_periods(spark):
    dice = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 23, "a\x0b" * 24, "no break\x1f " * 30, "tie " * 40, "tie " * 40, "one two three\n" * 2000]
    for _ in range(150):
        words, kinds = [], dice.choice([1, 2, 3, 40])
        while len(words) < dice.choice([20, 80, 400]):
            phrase = [str(dice.randrange(kinds)) for _ in range(dice.choice([1, 2, 3, 7, 17, 30]))]
            if words and dice.random() < 0.3:
                phrase = words[-dice.randrange(1, len(words) + 1):]
            words += (phrase * dice.randrange(1, 8))[:dice.randrange(1, 200)]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(t, "own") for t in texts], "text string, runs string").repartition(3)
    for row in df.select("text", repetitions(F.col("text")).alias("found")).collect():
        runs, collapsed = expected(row["text"])
        assert [tuple(r) for r in row["found"]["runs"]] == runs
        assert row["found"]["collapsed"] == collapsed


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(repetitions(F.col("text"))).count() == 0
