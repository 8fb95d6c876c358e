"""Deal rows into shards as a uniform random shuffle with exact shard sizes.

Rows first fall into partitions by a hash.  How many rows of each partition go to each shard is drawn from the
multivariate hypergeometric law: the counts that a uniform shuffle of all rows would give.  Within a partition a random order says which
rows those are; after the exchange, a second random order gives each row its slot in the shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.ranks import with_position

#: Rows that one task puts in order.
ROWS_PER_PARTITION = 100_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition, its number of rows for each shard; shard sizes differ by at most one."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    matrix = []
    for n in rows:
        drawn = rng.multivariate_hypergeometric(room, n, method="marginals")
        room -= drawn
        matrix.append(drawn.tolist())
    return matrix


def deal(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps within each shard) to every row.

    The numbers of rows in any two shards differ by at most one.  Rows are told apart by ``key`` and by a hash of the whole row, nulls
    included; wholly equal rows are interchangeable, so a repeated run deals the same rows to the same places.
    One row for each partition (its count) passes through the driver.
    """
    spark = df.sparkSession
    columns = [F.col(f"`{c}`") for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    mark = F.xxhash64(F.lit(seed), *columns)
    partitions = df.count() // ROWS_PER_PARTITION + int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("__mark", mark).withColumn("__part", F.pmod("__mark", F.lit(partitions)))
    counts = {r["__part"]: r["count"] for r in rows.groupBy("__part").count().collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(partitions)], shards, seed)
    ends = json.dumps([[p, *np.cumsum(row).tolist()] for p, row in enumerate(matrix)])
    table = (spark.range(1).select(F.explode(F.from_json(F.lit(ends), "array<array<bigint>>")).alias("e"))
             .select(F.element_at("e", 1).alias("__p"), F.slice("e", 2, shards).alias("__ends")))

    local = Window.partitionBy("__part").orderBy(F.xxhash64(F.lit(1), "__mark"), "__mark", key)
    dealt = (rows.withColumn("__rank", F.row_number().over(local)).join(table, F.col("__part") == F.col("__p"))
             .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__rank"))))
             .drop("__part", "__p", "__ends", "__rank"))
    again = F.xxhash64(F.lit(2), "__mark")
    buckets = sum(counts.values()) // shards // ROWS_PER_PARTITION + 1
    return with_position(dealt, ["shard"], F.pmod(again, F.lit(buckets)), [again, F.col("__mark"), F.col(key)], "slot").drop("__mark")
