"""Row positions within groups of any size, without one task ever holding a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0 without gaps, by ``bucket`` and then ``order``.

    A window sees one bucket of one group; counts for each bucket say where it starts.  ``bucket`` must depend only
    on the row and cut large groups into parts of a bounded size.
    """
    # null keys are equal within a struct, so the join can use the window's partitions and doesn't move the rows again
    rows = df.withColumns({"__group": F.struct(*keys), "__bucket": bucket})
    starts = (rows.groupBy("__group", "__bucket").agg(F.count("*").alias("__n"))
              .select(F.col("__group").alias("__g"), F.col("__bucket").alias("__b"), F.coalesce(F.sum("__n").over(
                  Window.partitionBy("__group").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__start")))
    inner = rows.withColumn("__at", F.row_number().over(Window.partitionBy("__group", "__bucket").orderBy(*order)))
    return (inner.join(starts, (F.col("__group") == F.col("__g")) & (F.col("__bucket") == F.col("__b")))
            .withColumn(name, F.col("__start") + F.col("__at") - 1).drop("__group", "__bucket", "__g", "__b", "__start", "__at"))
