"""Forecast how often each product will be bought in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.model import Clickstream
from clickreef.operators.buyers import midnight
from clickreef.operators.lookups import with_event_names, with_pages
from clickreef.session import checkpointed

HORIZON = 28
FEATURES = ["recent", "longer", "promoted", "weekend"]


def daily_purchases(cs: Clickstream, known_before: dt.date | None = None) -> DataFrame:
    """``product_id``, ``day`` and ``bought``: visits that bought the product, dated by their first purchase."""
    v = cs.vocabulary
    events = cs.events if known_before is None else cs.events.where(F.col("received_time") < midnight(known_before))
    named = with_event_names(events.where("visit_id is not null").select("visit_id", "page_id", "event_type", "event_time"), cs.event_types, "inner")
    orders = named.where(F.col("event_name") == v.purchase).groupBy("visit_id").agg(F.to_date(F.min("event_time")).alias("day"))
    carts = with_pages(named.where(F.col("event_name") == v.add_to_cart), cs.pages, "inner").where("product_id is not null")
    return carts.select("visit_id", "product_id").distinct().join(orders, "visit_id").groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("bought"))


def forecast_rows(cs: Clickstream, purchases: DataFrame, day: dt.date) -> DataFrame:
    """One row for each product and each of the ``HORIZON`` days from ``day``, with what the purchases before ``day`` say.

    ``plain`` is the product's mean of the last ``HORIZON`` days.
    """
    age = F.datediff(F.lit(day), "day")
    sums = purchases.where(age > 0).groupBy("product_id").agg(
        F.sum(F.when(age <= HORIZON, F.col("bought")).otherwise(0)).alias("recent"), F.sum(F.when(age <= 3 * HORIZON, F.col("bought")).otherwise(0)).alias("longer")
    )
    days = F.explode(F.sequence(F.lit(day), F.lit(day + dt.timedelta(HORIZON - 1)))).alias("day")
    rows = cs.pages.where("product_id is not null").select("product_id").distinct().join(sums, "product_id", "left").fillna(0).select("*", days)
    offers = cs.campaigns.where("start_date <= end_date").select(F.col("products").alias("product_id"), F.explode(F.sequence("start_date", "end_date")).alias("day"))
    rows = rows.join(offers.distinct().withColumn("promoted", F.lit(1.0)), ["product_id", "day"], "left").fillna(0.0, ["promoted"])
    plain = F.col("recent") / HORIZON
    return rows.select(
        "product_id", "day", plain.alias("plain"), F.log(plain + 0.01).alias("recent"), F.log(F.col("longer") / (3 * HORIZON) + 0.01).alias("longer"),
        "promoted", F.dayofweek("day").isin(1, 7).cast("double").alias("weekend"),
    )


def with_actual(rows: DataFrame, purchases: DataFrame) -> DataFrame:
    return rows.join(purchases.select("product_id", "day", F.col("bought").cast("double").alias("label")), ["product_id", "day"], "left").fillna(0.0, ["label"])


def product_demand_forecast(cs: Clickstream, day: dt.date, lessons: int = 5) -> tuple[DataFrame, PipelineModel]:
    """Expected purchases of every product on each of the ``HORIZON`` days from ``day``, from rows received before ``day``.

    A Poisson regression learns from ``lessons`` earlier periods how purchases follow from those of the
    weeks before, the day of the week and running offers.
    """
    known = checkpointed(daily_purchases(cs, day))
    training = None
    for lesson in range(1, lessons + 1):
        then = day - dt.timedelta(HORIZON * lesson)
        part = with_actual(forecast_rows(cs, known, then), known)
        training = part if training is None else training.union(part)
    regression = GeneralizedLinearRegression(family="poisson", link="log", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(checkpointed(training))
    forecast = model.transform(forecast_rows(cs, known, day))
    return forecast.select("product_id", "day", F.col("prediction").alias("expected_purchases"), "plain"), model
