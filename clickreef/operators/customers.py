"""Customers behind the user accounts: linked accounts, clean attributes, and the data of long inactive ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import day_first_date, is_blank, strip_edges
from clickreef.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of links, of every node in ``links``.

    ``links`` has the columns ``a`` and ``b`` of any ordered type. Each round
    hangs all larger neighbours of a node on its smallest one, then all smaller
    ones, until every node hangs on its root. The rounds grow with the
    logarithm of a chain's length. Each round is checkpointed.
    """

    def signature(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first())

    def least_near(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def hung(neighbours: DataFrame, least: DataFrame) -> DataFrame:
        """Hang the neighbours of each node on the least one of its neighbourhood."""
        return neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")

    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := signature(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = checkpointed(hung(both.where("b > a"), least_near(both)).distinct())
        least = least_near(larger)
        links = checkpointed(hung(larger, least).union(least.select("a", F.col("low").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def customer_identities(events: DataFrame, users: DataFrame) -> DataFrame:
    """The customer of every user account: accounts that share cookies, directly or over visits, belong together.

    A visit links each of its cookies to its lowest one, so its links grow with its cookies and not with
    their pairs. Blank cookies and visits link nothing.
    """
    accounts = users.select("user_id", "cookie_id").distinct()
    seen = events.where(~is_blank("visit_id") & ~is_blank("cookie_id")).select("visit_id", "cookie_id").distinct()
    shared = seen.groupBy("visit_id").agg(F.min("cookie_id").alias("low"), F.max("cookie_id").alias("high")).where("low <> high")
    cookie, account = F.concat(F.lit("c"), "cookie_id"), F.concat(F.lit("u"), F.col("user_id").cast("string"))
    links = seen.join(shared, "visit_id").select(cookie.alias("a"), F.concat(F.lit("c"), "low").alias("b"))
    links = links.union(accounts.where(~is_blank("cookie_id")).select(account, cookie))
    joined = checkpointed(components(links))
    member = joined.select("root", F.when(F.col("node").startswith("u"), F.substring("node", 2, 30).cast("bigint")).alias("user_id"))
    sizes = member.groupBy("root").agg(
        F.min("user_id").alias("customer_id"), F.count("user_id").alias("accounts"), F.count_if(F.col("user_id").isNull()).alias("cookies")
    )
    found = member.where("user_id is not null").join(sizes, "root").drop("root")
    return users.select("user_id").distinct().join(found, "user_id", "left").select(
        "user_id", F.coalesce("customer_id", "user_id").alias("customer_id"),
        F.coalesce("accounts", F.lit(1).cast("bigint")).alias("accounts"), F.coalesce("cookies", F.lit(0).cast("bigint")).alias("cookies"),
    )


def clean_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each customer, and the differing values of customers in conflict.

    A customer gets the age band and country listed with most of their cookies; ties go to the lowest value.
    Returns ``(clean, conflicts)``; ``conflicts`` has ``user_id``, ``attribute``, ``value`` and ``cookies``.
    """
    band, country = strip_edges("age_band"), F.upper(strip_edges("country_code"))
    tidy = users.select(
        "user_id", "cookie_id", day_first_date("start_date").alias("day"),
        F.when(band != "", band).alias("age_band"), F.when(strip_edges("country_code").rlike("^[A-Za-z]{2}$"), country).alias("country_code"),
    )
    values = tidy.select("user_id", "cookie_id", F.explode(F.create_map(F.lit("age_band"), "age_band", F.lit("country_code"), "country_code")).alias("attribute", "value"))
    votes = values.where("value is not null").distinct().groupBy("user_id", "attribute", "value").agg(F.count(F.lit(1)).alias("cookies"))

    def chosen(attribute: str) -> Column:
        return F.min_by(F.when(F.col("attribute") == attribute, F.col("value")), F.when(F.col("attribute") == attribute, F.struct(-F.col("cookies"), F.col("value")))).alias(attribute)

    picked = votes.groupBy("user_id").agg(
        chosen("age_band"), chosen("country_code"),
        (F.greatest(F.count_if(F.col("attribute") == "age_band"), F.count_if(F.col("attribute") == "country_code")) > 1).alias("in_conflict"),
    )
    days = tidy.groupBy("user_id").agg(F.min("day").alias("first_day"), F.count_distinct("cookie_id").alias("cookies"))
    clean = days.join(picked, "user_id", "left").select(
        "user_id", "age_band", "country_code", "first_day", "cookies", F.coalesce("in_conflict", F.lit(False)).alias("in_conflict")
    )
    disputed = votes.groupBy("user_id", "attribute").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return clean, votes.join(disputed, ["user_id", "attribute"]).select("user_id", "attribute", "value", "cookies")


def expire_customer_data(events: DataFrame, users: DataFrame, limit: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Take the customers not seen since ``limit`` out of both tables. Returns ``(events, users, expired cookies)``.

    A user expires when all events of their cookies lie before ``limit``, a cookie when all its users do, or
    without users, when all its own events do. Events stay, but those of expired cookies lose the cookie and
    the query part of the address.
    """
    last_seen = events.where("cookie_id is not null").groupBy("cookie_id").agg(F.max("event_time").alias("last_seen"))
    accounts = users.select("user_id", "cookie_id").distinct()
    active = accounts.join(last_seen, "cookie_id", "left").groupBy("user_id").agg(F.max("last_seen").alias("last_seen"))
    expired_users = active.where(F.col("last_seen") < limit).select("user_id")
    standing = accounts.join(expired_users.withColumn("gone", F.lit(True)), "user_id", "left")
    listed = standing.groupBy("cookie_id").agg(F.bool_and(F.col("gone").isNotNull()).alias("all_gone"))
    expired_cookies = last_seen.join(listed, "cookie_id", "left").where(F.coalesce("all_gone", F.col("last_seen") < limit)).select("cookie_id")
    marked = events.join(expired_cookies.withColumn("gone", F.lit(True)), "cookie_id", "left")
    gone = F.col("gone").isNotNull()
    changed = {
        "cookie_id": F.when(~gone, F.col("cookie_id")),
        "page_url": F.when(gone, F.regexp_extract("page_url", r"^[^?#]*", 0)).otherwise(F.col("page_url")),
    }
    kept = marked.select(*[changed.get(c, F.col(c)).alias(c) for c in events.columns])
    return kept, users.join(expired_users, "user_id", "left_anti").select(*users.columns), expired_cookies
