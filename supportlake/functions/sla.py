"""SLA and calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlake.functions.time import MICROS_PER_HOUR, elapsed_micros


def null_if_negative(c: Column) -> Column:
    """Blank a negative duration and keep the row."""
    return F.when(c >= 0, c)


def sla_breach_flag(created: Column, resolved: Column, resolution_minutes: Column,
                    target_hours: Column, as_of: Column) -> Column:
    """1 when a resolved ticket took longer than its target, or an open ticket
    is older than it at ``as_of``; otherwise 0, never NULL.

    The comparison is strict and unrounded: exactly on target is no breach,
    a fraction of a second over is.  A ticket counts as open when
    ``resolved_at`` is NULL, whatever its status says.
    """
    target = target_hours.cast("long") * F.lit(MICROS_PER_HOUR)
    resolved_late = resolution_minutes.isNotNull() & (elapsed_micros(created, resolved) > target)
    open_late = resolved.isNull() & created.isNotNull() & (elapsed_micros(created, as_of) > target)
    return F.when(resolved_late | open_late, F.lit(1)).otherwise(F.lit(0))


def business_day_flag(is_weekend: Column, is_holiday: Column) -> Column:
    """True when the day is neither a weekend nor a holiday; NULL counts as false."""
    return ~F.coalesce(is_weekend, F.lit(False)) & ~F.coalesce(is_holiday, F.lit(False))
