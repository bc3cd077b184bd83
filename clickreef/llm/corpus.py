"""Readers and column helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreef.session import checkpointed, run_folder

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(row_id: Column, folds: int) -> Column:
    """The fold a row belongs to, from a checksum of its id written as text."""
    return F.crc32(row_id.cast("string").cast("binary")) % folds


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    return checkpointed(df)


def sized(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back as a table, so that Spark plans joins by its real size."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, row_id: str, rows: int) -> DataFrame:
    """At most about ``rows`` rows of ``df``, the same ones on every run.

    Rows are chosen by a hash of their id, so the choice doesn't depend on how
    the table is partitioned. Only the id column is read to count the rows.
    """
    total = df.select(row_id).count()
    if total <= rows:
        return df
    keep = int(rows / total * 2**31)
    return df.where((F.xxhash64(F.col(row_id), F.lit("sample")).bitwiseAND(F.lit(2**31 - 1))) < keep)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary Arrow column in one array, and where each value starts (one entry more at the end)."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return values[ends[0] : ends[-1]], ends - ends[0]
