"""Keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("batch_id", "row_seq")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key (NULL keys form one group): the row that is greatest
    in ``order_by``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key; a key holding a
    large share of the rows does not pile up in one task.  Rows tied on
    ``order_by`` must be exact copies, which the arrival order guarantees.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return (
        df.withColumn("_version_rank", F.row_number().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the row that is least in ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_by])
    return (
        df.withColumn("_version_rank", F.row_number().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
