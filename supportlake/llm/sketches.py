"""Document fingerprints that compare documents of very different lengths.

A sketch keeps every shingle hash below a fixed fraction of the hash range, and at least a fixed number of the lowest ones, so short texts are kept whole
or nearly so.  Sketches of parts merge by union, and the shares of common hashes estimate how much of one document another contains, however much longer it
is.  Only the part of the range that both sketches cover is compared: beside a long text, that leaves a short one few hashes and the estimate rough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sketches keep the hashes below this one, an eighth of the range, and at least so many of the lowest.
BOUND, LEAST = -(1 << 63) + (1 << 61), 64


def sketch(text: Column, words: int = 5) -> Column:
    """The text's distinct shingle hashes below ``BOUND``, in order; its ``LEAST`` lowest ones, or all, if fewer are that low.

    A shingle is ``words`` words in a row; a text with fewer is one shingle, and one without words has an empty sketch.  Of the union of two
    sketches, the same rule keeps the sketch of both texts together.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    last = lambda w: F.greatest(F.size(w) - words, F.lit(0))
    hashes = lambda w: F.transform(F.sequence(F.lit(0), last(w)), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(words))))
    lowest = lambda h: once(F.filter(h, lambda x: x < BOUND), lambda low: F.when(F.size(low) >= LEAST, low).otherwise(F.slice(h, 1, LEAST)))
    kept = lambda w: once(F.array_sort(F.array_distinct(hashes(w))), lowest)
    return once(found, lambda w: F.when(F.size(w) > 0, kept(w)).otherwise(F.array().cast("array<bigint>")))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller document's shingles that the other has; 1 for two empty sketches, 0 for one.

    It is also 0 if one document has no hash in the range that both sketches cover.
    """
    top = lambda s: F.when(F.size(s) > LEAST, F.lit(BOUND - 1)).when(F.size(s) == LEAST, F.element_at(s, -1)).otherwise(F.lit((1 << 63) - 1))
    within = lambda p, end: F.struct(F.filter(p["a"], lambda x: x <= end).alias("a"), F.filter(p["b"], lambda x: x <= end).alias("b"))
    covered = lambda p: once(F.least(top(p["a"]), top(p["b"])), lambda end: within(p, end))
    least = lambda p: F.least(F.size(p["a"]), F.size(p["b"]))
    share = lambda p: F.when(least(p) > 0, F.size(F.array_intersect(p["a"], p["b"])) / least(p)).otherwise(F.lit(0.0))
    empty = lambda p: F.greatest(F.size(p["a"]), F.size(p["b"])) == 0
    return once(F.struct(a.alias("a"), b.alias("b")), lambda p: F.when(empty(p), F.lit(1.0)).otherwise(once(covered(p), share)))


def as_text(hashes: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(df: DataFrame, order: str, tie: list[str], columns: list[str], rows_per_range: int = 50_000) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the next row by ``order`` (long) and ``tie``; after the last, the first.

    Rows go to ranges of ``order`` that hold at most about ``rows_per_range`` rows each, so no task orders them all.  Each range also gets the
    first row of the next one.  Null counts as the least value.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    ranges = df.count() // rows_per_range + int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.percentile_approx(key, F.array(*(F.lit(i / ranges) for i in range(ranges))), F.lit(max(10_000, 100 * ranges)))
    least, found = df.agg(F.min(key), steps).first() or (None, None)
    starts = sorted({least, *(found or [])} - {None}) or [0]
    bounds = F.array(*map(F.lit, starts))
    own = F.size(F.filter(bounds, lambda b: b <= F.col("__key"))) - 1
    before = F.when(F.array_contains(bounds, F.col("__key")), F.pmod(F.col("__own") - 1, F.lit(len(starts))))
    rows = (df.withColumn("__key", key).withColumn("__own", own)
            .withColumn("__range", F.explode(F.array_compact(F.array(F.struct(F.col("__own").alias("at"), F.lit(False).alias("guest")),
                                                                     F.when(before.isNotNull(), F.struct(before.alias("at"), F.lit(True).alias("guest"))))))))
    window = Window.partitionBy("__range.at").orderBy("__range.guest", "__key", *tie)
    return (rows.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
            .where(~F.col("__range.guest")).drop("__key", "__own", "__range"))
