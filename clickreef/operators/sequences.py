"""Ordered steps within a visit: consecutive pairs and the first N steps.

A window partitioned by visit alone sends a whole visit to one task, and a
crawler visit can hold a large share of all rows. Here the window is
partitioned by (visit, time slice) instead: pairs inside a slice come from
``lead`` over the slice, and the one pair crossing each slice boundary is
stitched from per-slice first and last steps, which are aggregates (one row
per slice). Work per task is bounded by the rows of one visit in one slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.operators.spread import dealt_by, tasks_for

DEFAULT_SLICE_HOURS = 1


def time_slice(ts: str, slice_hours: int = DEFAULT_SLICE_HOURS) -> Column:
    """Hours since 1970-01-01 of a zone-less timestamp, in blocks of ``slice_hours``.

    Monotone in the stored wall-clock time and independent of the session zone.
    """
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)
    return F.floor(hours / F.lit(slice_hours)).cast("bigint")


def consecutive_pairs(
    df: DataFrame,
    visit_col: str,
    value_cols: list[str],
    order_cols=("event_time", "event_id"),
    slice_hours: int = DEFAULT_SLICE_HOURS,
    table: DataFrame | None = None,
) -> DataFrame:
    """Every two consecutive rows of a visit, ordered by ``order_cols``.

    Returns ``visit_col``, ``first`` and ``second`` (structs of ``value_cols``).
    Rows with equal order keys keep a stable order, so exact repeats stay as
    separate steps. The number of tasks follows the rows of ``table``, the
    stored table that ``df`` comes from (by default ``df`` itself).
    """
    ts = order_cols[0]
    tasks = tasks_for(df if table is None else table)
    x = df.select(
        visit_col,
        time_slice(ts, slice_hours).alias("_slice"),
        F.struct(*order_cols).alias("_ord"),
        F.struct(*value_cols).alias("_val"),
    )
    x = dealt_by(x, tasks, visit_col, "_slice")
    in_slice = Window.partitionBy(visit_col, "_slice").orderBy("_ord")
    inner = x.select(
        visit_col,
        F.col("_val").alias("first"),
        F.lead("_val").over(in_slice).alias("second"),
    ).filter(F.col("second").isNotNull())
    ends = x.groupBy(visit_col, "_slice").agg(
        F.min_by("_val", "_ord").alias("_head"),
        F.max_by("_val", "_ord").alias("_tail"),
    )
    across = Window.partitionBy(visit_col).orderBy("_slice")
    boundary = dealt_by(ends, tasks, visit_col).select(
        visit_col,
        F.col("_tail").alias("first"),
        F.lead("_head").over(across).alias("second"),
    ).filter(F.col("second").isNotNull())
    return inner.unionByName(boundary)


def rows_before_first(
    rows: DataFrame,
    events: DataFrame,
    match: Column,
    visit_col: str = "visit_id",
    order_cols=("event_time", "event_id"),
    slice_hours: int = DEFAULT_SLICE_HOURS,
    table: DataFrame | None = None,
) -> DataFrame:
    """``rows`` that come before the visit's first row of ``events`` for which ``match`` holds.

    ``rows`` must be among ``events``. Adds ``_first``, the ``order_cols`` of that row; it is null in visits
    without one, which stay whole. The join is on (visit, time slice), so a
    visit with very many rows is spread over tasks. Their number follows the
    rows of ``table``, the stored table that ``rows`` come from (by default
    ``rows`` themselves).
    """
    tasks = tasks_for(rows if table is None else table)
    part = F.coalesce(time_slice(order_cols[0], slice_hours), F.lit(-1)).alias("_slice")
    key = F.struct(*order_cols)
    first = events.select(visit_col, part, F.when(match, key).alias("_first"))
    first = dealt_by(first, tasks, visit_col, "_slice").groupBy(visit_col, "_slice").agg(F.min("_first").alias("_first"))
    first = dealt_by(first, tasks, visit_col).withColumn("_first", F.min("_first").over(Window.partitionBy(visit_col)))
    parts = rows.select("*", part)
    if tasks:  # a short table may need no shuffle for the join
        parts = dealt_by(parts, tasks, visit_col, "_slice")
    joined = parts.join(first, [visit_col, "_slice"]).drop("_slice")
    return joined.filter(F.col("_first").isNull() | (key < F.col("_first")))


def first_steps(
    df: DataFrame, visit_col: str, value_col: str, depth: int, order_cols=("event_time", "event_id")
) -> DataFrame:
    """The first ``depth`` values of each visit in order, as ``steps`` (an array).

    Spark applies the row limit to each visit before the shuffle as well, so a
    long visit sends at most ``depth`` rows from each task.
    """
    step = F.struct(*order_cols, F.col(value_col).alias("_v")).alias("_step")
    place = F.row_number().over(Window.partitionBy(visit_col).orderBy("_step"))
    first = df.select(visit_col, step).withColumn("_place", place).filter(F.col("_place") <= depth)
    steps = F.transform(F.array_sort(F.collect_list("_step")), lambda s: s["_v"])
    return first.groupBy(visit_col).agg(steps.alias("steps"))
