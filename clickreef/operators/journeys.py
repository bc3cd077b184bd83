"""Navigation analyses: event sequences, paths, drop-off, section flow, cart pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreef.functions.metrics import percent
from clickreef.model import Clickstream
from clickreef.operators.lookups import section_of, with_event_names, with_pages
from clickreef.operators.sequences import consecutive_pairs, first_steps


def _named_events(cs: Clickstream) -> DataFrame:
    ev = cs.events.select("event_id", "visit_id", "page_id", "event_type", "event_time").filter(
        F.col("visit_id").isNotNull()
    )
    return with_event_names(ev, cs.event_types, "inner")


def _page_views(cs: Clickstream) -> DataFrame:
    ev = _named_events(cs).filter(F.col("event_name") == cs.vocabulary.page_view)
    return with_pages(ev, cs.pages, "inner", columns=["page_name", "product_category"])


def common_event_sequences(cs: Clickstream, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of consecutive event names within a visit."""
    pairs = consecutive_pairs(_named_events(cs), "visit_id", ["event_name"], table=cs.events)
    seq = F.concat_ws(" > ", F.col("first.event_name"), F.col("second.event_name"))
    return (
        pairs.groupBy(seq.alias("sequence"))
        .agg(F.count("*").alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("sequence"))
        .limit(k)
    )


def top_navigation_paths(cs: Clickstream, depth: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` most common paths made of a visit's first ``depth`` page views."""
    steps = first_steps(_page_views(cs), "visit_id", "page_name", depth)
    return (
        steps.groupBy(F.array_join("steps", " > ").alias("path"))
        .agg(F.count("*").alias("visits"))
        .orderBy(F.desc("visits"), F.asc("path"))
        .limit(k)
    )


def section_flow(cs: Clickstream) -> DataFrame:
    """Moves between site sections on consecutive page views of a visit."""
    pv = _page_views(cs).withColumn("section", section_of("page_name", "product_category"))
    pairs = consecutive_pairs(pv, "visit_id", ["section"], table=cs.events)
    moves = pairs.select(
        F.col("first.section").alias("from_section"), F.col("second.section").alias("to_section")
    ).filter(F.col("from_section") != F.col("to_section"))
    return moves.groupBy("from_section", "to_section").agg(F.count("*").alias("transitions"))


def page_drop_off(cs: Clickstream) -> DataFrame:
    """Per page name: visits that reached it and visits that ended there without buying.

    Per (visit, page name) the latest (event_time, event_id) is aggregated
    first; the visit's last page and purchase flag then come from a window over
    those few rows per visit.
    """
    v = cs.vocabulary
    ev = cs.events.select("event_id", "visit_id", "page_id", "event_type", "event_time").filter(
        F.col("visit_id").isNotNull()
    )
    ev = with_pages(with_event_names(ev, cs.event_types), cs.pages, columns=["page_name"])
    per_page = ev.groupBy("visit_id", "page_name").agg(
        F.max(F.when(F.col("page_name").isNotNull(), F.struct("event_time", "event_id"))).alias("_last"),
        F.bool_or(F.col("event_name") == v.purchase).alias("_bought"),
    )
    per_visit = Window.partitionBy("visit_id")
    flagged = (
        per_page.withColumn("_purchased", F.coalesce(F.bool_or("_bought").over(per_visit), F.lit(False)))
        .withColumn("_exit", F.max_by("page_name", "_last").over(per_visit))
        .filter(F.col("page_name").isNotNull())
    )
    agg = flagged.groupBy("page_name").agg(
        F.count("*").alias("visits"),
        F.count_if((F.col("page_name") == F.col("_exit")) & ~F.col("_purchased")).alias("drop_offs"),
    )
    return agg.withColumn("drop_off_rate", percent("drop_offs", "visits"))


def _carted_sets(cs: Clickstream) -> DataFrame:
    """Per visit: its sorted set of carted product ids and whether it purchased.

    The set is bounded by the catalogue however many rows the visit has.
    """
    v = cs.vocabulary
    ev = with_pages(_named_events(cs), cs.pages, columns=["product_id"])
    carted = F.when((F.col("event_name") == v.add_to_cart), F.col("product_id"))
    return ev.groupBy("visit_id").agg(
        F.array_sort(F.collect_set(carted)).alias("_products"),
        F.bool_or(F.col("event_name") == v.purchase).alias("_bought"),
    )


def _pairs_of(sets: DataFrame) -> DataFrame:
    """One row ``p`` = (product_a, product_b), a < b, per pair within each visit's set."""
    return sets.filter(F.size("_products") > 1).select(
        F.explode(
            F.flatten(
                F.transform(
                    "_products",
                    lambda a: F.transform(
                        F.filter("_products", lambda b: b > a),
                        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("p"),
        "_bought",
    )


def product_pairs_in_cart(cs: Clickstream) -> DataFrame:
    """Unordered pairs of different products carted in the same visit.

    Each visit is first reduced to its set of carted products, which is bounded
    by the catalogue; pairs are generated from that set, never from rows.
    """
    pairs = _pairs_of(_carted_sets(cs))
    return pairs.groupBy(F.col("p.product_a").alias("product_a"), F.col("p.product_b").alias("product_b")).agg(
        F.count("*").alias("visits"), F.count_if("_bought").alias("bought_visits")
    )


def cart_pair_lift(cs: Clickstream) -> DataFrame:
    """Market-basket measures of products carted in the same visit.

    Per unordered pair (product_a < product_b) carted together at least once:
    ``visits`` carting both, ``visits_a`` and ``visits_b`` carting each,
    ``carting_visits`` carting anything; ``support`` = visits / carting
    visits, ``confidence_a_to_b`` = visits / visits_a and ``confidence_b_to_a``
    = visits / visits_b, as percentages to two places; ``lift`` = support over
    the product of the single-product shares (1 = independent), unrounded.

    Per-product counts come from the same bounded per-visit sets, plus one
    extra row (product NULL) counting every carting visit, so the total is
    read from a catalogue-sized table rather than joined as a scalar.
    """
    sets = _carted_sets(cs).filter(F.size("_products") > 0)
    singles = (
        sets.select(F.explode(F.concat("_products", F.array(F.lit(None).cast("int")))).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("n"))
    )
    # One row per product plus one: a window over the whole table is catalogue-sized.
    total = F.max(F.when(F.col("product_id").isNull(), F.col("n"))).over(Window.partitionBy())
    singles = singles.withColumn("carting_visits", total).filter(F.col("product_id").isNotNull())
    pairs = _pairs_of(sets).groupBy(
        F.col("p.product_a").alias("product_a"), F.col("p.product_b").alias("product_b")
    ).agg(F.count("*").alias("visits"))
    a = singles.select(F.col("product_id").alias("product_a"), F.col("n").alias("visits_a"), "carting_visits")
    b = singles.select(F.col("product_id").alias("product_b"), F.col("n").alias("visits_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "visits",
        "visits_a",
        "visits_b",
        "carting_visits",
        percent("visits", "carting_visits").alias("support"),
        percent("visits", "visits_a").alias("confidence_a_to_b"),
        percent("visits", "visits_b").alias("confidence_b_to_a"),
        (
            F.col("visits").cast("double") * F.col("carting_visits") / (F.col("visits_a") * F.col("visits_b"))
        ).alias("lift"),
    )


def product_view_depth(cs: Clickstream) -> DataFrame:
    """Visits and their purchase rate by how many distinct product pages they viewed.

    ``depth`` counts the distinct product pages of a visit's Page View rows
    (0 when it viewed none); a visit purchases when any of its rows is a
    Purchase. Rows with an unknown type count nowhere. Both steps are
    aggregations that combine map-side, so a crawler visit is one row before
    the second shuffle.
    """
    v = cs.vocabulary
    ev = cs.events.select("visit_id", "page_id", "event_type").filter(F.col("visit_id").isNotNull())
    decoded = with_pages(with_event_names(ev, cs.event_types), cs.pages, columns=["product_id"])
    viewed = (F.col("event_name") == v.page_view) & F.col("product_id").isNotNull()
    per_visit = decoded.groupBy("visit_id").agg(
        F.count_distinct(F.when(viewed, F.col("page_id"))).alias("depth"),
        F.coalesce(F.bool_or(F.col("event_name") == v.purchase), F.lit(False)).alias("_bought"),
    )
    per_depth = per_visit.groupBy("depth").agg(
        F.count("*").alias("visits"), F.count_if("_bought").alias("purchasing_visits")
    )
    return per_depth.select(
        F.col("depth").cast("int").alias("depth"),
        "visits",
        "purchasing_visits",
        percent("purchasing_visits", "visits").alias("purchase_rate"),
    )
