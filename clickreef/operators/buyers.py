"""Which known users are likely to purchase in the coming weeks, judged by what is known on a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names
from clickreef.operators.visits import lowest_user_per_cookie
from clickreef.session import checkpointed

#: Spans in days before the day in question over which activity is counted.
SPANS = (7, 30, 90, 3650)
ACTIONS = ("events", "carts", "purchases", "clicks")
FEATURES = [f"{action}_{span}" for action in ACTIONS for span in SPANS] + ["active_days", "days_since_seen", "days_since_purchase", "days_known"]


def midnight(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def daily_activity(cs: Clickstream, known_before: dt.date | None = None) -> DataFrame:
    """Per user and day of the event: events, cart adds, purchases and ad clicks, from rows received before ``known_before``."""
    v = cs.vocabulary
    events = cs.events if known_before is None else cs.events.where(F.col("received_time") < midnight(known_before))
    named = with_event_names(events.where("cookie_id is not null").select("cookie_id", "event_type", "event_time"), cs.event_types)
    name = F.col("event_name")
    per_cookie = named.groupBy("cookie_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(name == v.add_to_cart).alias("carts"),
        F.count_if(name == v.purchase).alias("purchases"), F.count_if(name == v.ad_click).alias("clicks"),
    )
    per_user = per_cookie.join(lowest_user_per_cookie(cs.users), "cookie_id").groupBy("user_id", "day")
    return per_user.agg(*[F.sum(action).alias(action) for action in ACTIONS])


def buyer_features(activity: DataFrame, day: dt.date) -> DataFrame:
    """Features of every user in ``activity``, which must hold only what was known on ``day``."""
    age = F.greatest(F.datediff(F.lit(day), "day"), F.lit(0))
    counts = [F.sum(F.when(age <= span, F.col(action)).otherwise(0)).alias(f"{action}_{span}") for action in ACTIONS for span in SPANS]
    found = activity.groupBy("user_id").agg(
        *counts, F.count(F.lit(1)).alias("active_days"), F.min(age).alias("days_since_seen"),
        F.coalesce(F.min(F.when(F.col("purchases") > 0, age)), F.lit(SPANS[-1])).alias("days_since_purchase"), F.max(age).alias("days_known"),
    )
    return found.select("user_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def buys_within(activity: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Users with a purchase in the ``days`` days from ``day`` on, with ``label`` 1."""
    period = F.col("day").between(F.lit(day), F.lit(day + dt.timedelta(days - 1)))
    return activity.where(period & (F.col("purchases") > 0)).select("user_id").distinct().withColumn("label", F.lit(1.0))


def labelled(users: DataFrame, buyers: DataFrame) -> DataFrame:
    return users.join(buyers, "user_id", "left").fillna(0.0, ["label"])


def next_month_buyers(cs: Clickstream, day: dt.date, days: int = 30, lessons: int = 3) -> tuple[DataFrame, PipelineModel]:
    """Score every user known on ``day`` by the chance of a purchase in the following ``days`` days.

    The model learns from ``lessons`` earlier days, each ``days`` days apart. On each it sees
    the users as they were known then, and who bought until the next one. Nothing received
    on ``day`` or later is read.
    """
    parts = []
    known = checkpointed(daily_activity(cs, day))
    for lesson in range(1, lessons + 1):
        then = day - dt.timedelta(days * lesson)
        parts.append(labelled(buyer_features(daily_activity(cs, then), then), buys_within(known, then, days)))
    training = parts[0]
    for part in parts[1:]:
        training = training.union(part)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
    ).fit(checkpointed(training))
    scored = model.transform(buyer_features(known, day))
    return scored.select("user_id", vector_to_array("probability")[1].alias("purchase_probability")), model
