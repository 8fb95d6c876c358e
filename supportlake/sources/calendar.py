"""Generate the calendar source: a run of days with weekend and holiday flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def calendar_spine(spark: SparkSession, end: str | dt.date, days: int, holidays: DataFrame) -> DataFrame:
    """``days + 1`` consecutive dates ending on ``end``.  ``is_weekend`` is
    true on Saturday and Sunday; ``is_holiday`` and ``holiday_name`` come from
    ``holidays`` (``calendar_date``, ``holiday_name``, one row per date)."""
    end_date = F.lit(str(end)).cast("date")
    spine = spark.range(days + 1).select(F.date_sub(end_date, F.col("id").cast("int")).alias("calendar_date"))
    names = holidays.select(F.col("calendar_date").alias("_h_date"), F.col("holiday_name").alias("_h_name"),
                            F.lit(True).alias("_is_holiday"))
    joined = spine.join(names, F.col("calendar_date") == F.col("_h_date"), "left")
    return joined.select(
        "calendar_date",
        (F.weekday("calendar_date") >= 5).alias("is_weekend"),
        F.coalesce(F.col("_is_holiday"), F.lit(False)).alias("is_holiday"),
        F.col("_h_name").alias("holiday_name"),
    )
