"""Day intervals: tickets open at the end of calendar dates.

A ticket is open at the end of date ``d`` when it was created on or before
``d`` and is unresolved or resolved after ``d`` (a half-open interval
``[created_date, resolved_date)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ever_open(start: str = "created_date", end: str = "resolved_date"):
    """Rows whose interval is not empty: a start and no end on or before it."""
    return F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))


def explode_open_days(rows: DataFrame, calendar_dates: DataFrame, date_col: str = "calendar_date",
                      start: str = "created_date", end: str = "resolved_date") -> DataFrame:
    """One row per input row and calendar date it is open at the end of.

    Rows are expanded over the dates that the calendar has, so neither a
    missing date nor one mistyped centuries away makes further rows.  The
    dates are one array: it grows with the calendar, not with the rows.
    """
    dates = calendar_dates.where(F.col(date_col).isNotNull()).agg(F.array_sort(F.collect_set(date_col))).scalar()
    opened = rows.where(ever_open(start, end)).withColumn("_dates", dates)
    held = F.filter("_dates", lambda day: (day >= F.col(start)) & (F.col(end).isNull() | (day < F.col(end))))
    return opened.withColumn(date_col, F.explode(held)).drop("_dates")


def open_counts(rows: DataFrame, calendar_dates: DataFrame, keys: Sequence[str],
                measures: dict[str, str] | None = None, date_col: str = "calendar_date",
                start: str = "created_date", end: str = "resolved_date",
                counted: str | None = None) -> DataFrame:
    """Per key and calendar date: how many rows are open at the day's end,
    plus a sum of each 0/1 ``measures`` column over them, for every key of
    ``rows`` and every calendar date (zeros included).  With ``counted``,
    only rows where that boolean column is true are counted, while every
    row's key still gets its zero rows.

    A sweep in one pass over ``rows``: each row emits +1 at its start, -1 at
    its end and a marker for its key; these are summed per (key, date), a
    spine of zeros per key and calendar date is added, and a running total
    per key over dates gives the open counts.  The shuffle carries partial
    sums per (key, date), never per row, and each window partition holds one
    key's dates.  Dates before the calendar carry in.  A calendar row
    without a date gets zero counts for every key.
    """
    measures = measures or {}
    names = ["_n", *measures]
    opens = ever_open(start, end)
    if counted is not None:
        opens = opens & F.coalesce(F.col(counted), F.lit(False))
    def event(day, sign: int | None):
        weight = (lambda v: F.when(opens, v).otherwise(0).cast("long")) if sign else (lambda v: F.lit(0).cast("long"))
        values = [weight(F.lit(sign or 0))] + [weight(F.lit(sign or 0) * F.col(src).cast("long"))
                                               for src in measures.values()]
        return F.struct(day.alias("_day"), *[v.alias(n) for v, n in zip(values, names)],
                        F.lit(sign is None).alias("_marker"))
    events = rows.select(*keys, F.explode(F.array(
        event(F.col(start), 1),
        event(F.when(F.col(end).isNotNull(), F.col(end)), -1),
        event(F.lit(None).cast("date"), None))).alias("_e")).select(*keys, "_e.*")
    summed = events.groupBy(*keys, "_day").agg(*[F.sum(c).alias(c) for c in names])
    dates = calendar_dates.select(F.col(date_col).alias("_day")).where(F.col("_day").isNotNull()).distinct()
    first_day = dates.select(F.min("_day")).scalar()
    last_day = dates.select(F.max("_day")).scalar()
    key_values = summed.where(F.col("_day").isNull()).select(*keys)
    spine = key_values.withColumn("_day", F.explode(F.sequence(first_day, last_day))).select(
        *keys, "_day", *[F.lit(0).cast("long").alias(n) for n in names])
    per_day = summed.where(F.col("_day").isNotNull()).unionByName(spine).groupBy(*keys, "_day").agg(
        *[F.sum(c).alias(c) for c in names])
    running = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select(*keys, F.col("_day").alias(date_col),
                            F.sum("_n").over(running).alias("open_rows"),
                            *[F.sum(m).over(running).alias(m) for m in measures])
    dated = totals.join(dates, F.col(date_col) == F.col("_day"), "left_semi")
    has_undated = calendar_dates.select(F.count_if(F.col(date_col).isNull()) > 0).scalar()
    undated = key_values.where(has_undated).select(
        *keys, F.lit(None).cast("date").alias(date_col), F.lit(0).cast("long").alias("open_rows"),
        *[F.lit(0).cast("long").alias(m) for m in measures])
    return dated.unionByName(undated)
