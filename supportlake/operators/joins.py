"""Join helpers.

Dimension lookups leave the join strategy to Spark's own size checks: the
planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution turns a
sort-merge join into a broadcast join once a shuffled side proves small at
run time.  Beyond those limits the join stays a shuffle join, so nothing
that grows with the data is shipped whole to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(left: DataFrame, right: DataFrame, condition: Column | str | list, how: str = "left") -> DataFrame:
    """Join ``left`` to a dimension ``right``; Spark broadcasts the dimension
    when its planned or measured size is under the broadcast threshold."""
    return left.join(right, condition, how)


def anti_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 include_null: bool) -> DataFrame:
    """Child rows whose key matches no parent key.

    With ``include_null`` a NULL child key counts as missing (a left join
    followed by ``IS NULL``); without it NULL keys are skipped, as a
    relationship test does.
    """
    parent_keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    rows = child if include_null else child.where(F.col(child_key).isNotNull())
    return rows.join(parent_keys, F.col(child_key) == F.col("_parent_key"), "left_anti")
