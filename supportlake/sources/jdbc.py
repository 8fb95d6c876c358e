"""Read tables from and write tables to a relational database over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column; writes go out in parallel per partition with batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """A database table as a DataFrame, read in parallel ranges of
    ``partition_column`` when it is given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table with batched inserts."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def range_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Least and greatest value of a numeric column (one small aggregate)."""
    from pyspark.sql import functions as F
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
