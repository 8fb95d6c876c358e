"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the least node id of its component) for
    every node with at least one edge to another node.

    Distributed min-label propagation with pointer jumping: every round each
    node takes the least label among itself and its neighbours, then the
    label of its label.  Labels only ever fall, so the rounds end.  They are
    joins and aggregations on executors; the driver only learns whether a
    label changed.  Lineage is cut with ``checkpoint()`` in the session's
    checkpoint folder, so a lost executor recomputes at most one round.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")) \
        .select("node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        nearby = (links.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_nearby")))
        of_label = labels.select(F.col("node").alias("_label"), F.col("component").alias("_next"))
        stepped = (labels.join(nearby, "node")
                   .withColumn("_least", F.least("component", "_nearby"))
                   .join(of_label, F.col("_least") == F.col("_label"))
                   .select("node", F.least("_least", "_next").alias("component"),
                           (F.least("_least", "_next") < F.col("component")).alias("_fell"))
                   .checkpoint())
        labels = stepped.drop("_fell")
        if stepped.where("_fell").isEmpty():
            return labels
