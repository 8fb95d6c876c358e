"""Lineage stamping, appending loads, and per-load row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions import ntz_literal

RAW_TABLE_NAMES = {
    "tickets": "raw_tickets",
    "agents": "raw_agents",
    "departments": "raw_departments",
    "calendar": "raw_calendar",
    "surveys": "raw_surveys",
}


def stamp_lineage(df: DataFrame, batch_id: int, ingestion_ts: str,
                  source_file: str | Column | None = None, row_seq: Column | None = None) -> DataFrame:
    """Add the audit columns of a raw load.  ``source_file`` defaults to the
    file each row was read from; ``row_seq`` must order rows by arrival."""
    source = source_file if isinstance(source_file, Column) else (
        F.lit(source_file) if source_file is not None else F.col("_metadata.file_name"))
    cols = {"ingestion_ts": ntz_literal(ingestion_ts), "source_file": source,
            "batch_id": F.lit(batch_id).cast("int")}
    if row_seq is not None:
        cols["row_seq"] = row_seq.cast("long")
    return df.withColumns(cols)


def load_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table, load and source file, with the first and last
    ingestion times (exact repeats included)."""
    parts = []
    for table, name in RAW_TABLE_NAMES.items():
        parts.append(raw[name].groupBy("batch_id", "source_file").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        ).select(F.lit(table).alias("table_name"), "batch_id", "source_file", "row_count",
                 "first_ingestion_ts", "last_ingestion_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
