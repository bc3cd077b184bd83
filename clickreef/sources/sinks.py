"""Table sinks with the write semantics the jobs need.

Paths are Parquet table folders. Spark's file commit protocol makes each write
atomic per job, so a failed or re-run task never leaves partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def create_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a new table; fail if the table already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Drop the table if present and recreate it with ``schema`` (or ``df``'s own)."""
    out = df.to(schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append the rows of ``df`` (optionally only ``columns``) to the table."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").parquet(path)
