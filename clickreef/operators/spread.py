"""Deal rows to tasks so that a task's share doesn't grow with the table.

A task keeps the rows it sorts in memory. The session's number of shuffle
partitions is fixed, and adaptive execution merges partitions by their
compressed size, so on a long table every task would sort more and more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int | None:
    """Tasks that rows of ``table`` need, or None if there is a core for each, so that Spark may choose.

    Counts the rows, which for a stored table only reads the file footers.
    """
    needed = -(-table.count() // ROWS_PER_TASK)
    return needed if needed > table.sparkSession.sparkContext.defaultParallelism else None


def dealt_by(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, over ``tasks`` tasks or as many as Spark chooses."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
