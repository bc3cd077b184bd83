"""Campaign attribution: which campaign was running at a given time.

``campaigns`` has one row per (campaign, product). Attribution needs the
campaign windows, which are expanded into a *day table*: one row per calendar
day covered by any campaign, holding the candidate campaigns of that day sorted
by ``campaign_id``. Its size is bounded by the total length of the campaigns
(a fixed-size lookup), so the planner's size check broadcasts it and
attribution becomes an equi-join on the date -- no range join, no cross join,
no shuffle of the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def campaign_windows(campaigns: DataFrame) -> DataFrame:
    """One row per campaign window with the products it promotes."""
    return campaigns.groupBy("campaign_id", "campaign_name", "start_date", "end_date").agg(
        F.array_sort(F.collect_set("products")).alias("products")
    )


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """``day`` -> ``candidates``: the campaigns whose days include ``day``, lowest id first."""
    w = campaign_windows(campaigns).filter(F.col("start_date") <= F.col("end_date"))
    days = w.select(
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        F.struct("campaign_id", "campaign_name", "start_date", "end_date", "products").alias("c"),
    )
    return days.groupBy("day").agg(F.array_sort(F.collect_list("c")).alias("candidates"))


def _pick(candidates: Column, ts: Column, inclusive: bool) -> Column:
    if inclusive:
        return F.try_element_at(candidates, F.lit(1))
    # Both bounds strict and at midnight: the first instant of the first day
    # and the whole last day fall outside the window.
    inside = F.filter(
        candidates,
        lambda c: (ts > c["start_date"].cast("timestamp_ntz"))
        & (ts < c["end_date"].cast("timestamp_ntz")),
    )
    return F.try_element_at(inside, F.lit(1))


def attach_campaign(
    df: DataFrame,
    ts_col: str,
    campaigns: DataFrame,
    inclusive: bool = True,
    keep_products: bool = False,
) -> DataFrame:
    """Add ``campaign_id`` and ``campaign_name`` of the lowest campaign running at ``ts_col``.

    ``inclusive=True``: ``start_date <= date(ts) <= end_date``.
    ``inclusive=False``: ``start_date 00:00 < ts < end_date 00:00``, both strict.
    """
    days = campaign_days(campaigns).withColumnRenamed("day", "_campaign_day")
    ts = F.col(ts_col)
    joined = df.join(days, F.to_date(ts) == F.col("_campaign_day"), "left")
    chosen = _pick(F.col("candidates"), ts, inclusive)
    cols = [
        chosen["campaign_id"].alias("campaign_id"),
        chosen["campaign_name"].alias("campaign_name"),
    ]
    if keep_products:
        cols.append(chosen["products"].alias("campaign_products"))
    return joined.select(*df.columns, *cols)


def attach_every_campaign(df: DataFrame, ts_col: str, campaigns: DataFrame) -> DataFrame:
    """Repeat each row for every campaign running on the day of ``ts_col``, as ``campaign_id``; once with NULL if none is."""
    days = campaign_days(campaigns).select(
        F.col("day").alias("_campaign_day"), F.array_distinct(F.col("candidates.campaign_id")).alias("_running")
    )
    joined = df.join(days, F.to_date(ts_col) == F.col("_campaign_day"), "left")
    return joined.select(*df.columns, F.explode_outer("_running").alias("campaign_id"))
