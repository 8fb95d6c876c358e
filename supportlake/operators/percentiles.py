"""Exact nearest-rank percentiles per group, computed from value counts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, group: str | Sequence[str], value: str,
                 probabilities: Sequence[float]) -> DataFrame:
    """For each group, the smallest value with at least a share ``p`` of the
    group's non-NULL values at or below it (rank ``ceil(p * n)``).

    Values are first counted per (group, value), which combines map-side, so
    the sort that follows sees distinct values rather than rows; a group
    holding a large share of rows costs only its number of distinct values.
    Ranks use exact integer arithmetic.  Returns the group columns, ``n`` and
    one column ``p_<index>`` per probability; groups without values are absent.
    """
    keys = [group] if isinstance(group, str) else list(group)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("_count")))
    by_value = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, value,
        F.sum("_count").over(by_value).alias("_cum"),
        F.sum("_count").over(whole).alias("n"),
    )
    picks = []
    for i, p in enumerate(probabilities):
        frac = Fraction(str(p))
        rank = F.ceil((F.col("n") * F.lit(frac.numerator)) / F.lit(frac.denominator))
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(f"p_{i}"))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *picks)
