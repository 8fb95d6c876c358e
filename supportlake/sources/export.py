"""Headered CSV export and read-back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supportlake.schemas import ddl


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV: comma separator, NULL as the empty field, dates
    as ``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``."""
    (df.write.mode(mode)
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """Read headered CSV with a declared schema (no type inference)."""
    return (spark.read.schema(ddl(schema))
            .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
            .option("nullValue", null_value).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))
