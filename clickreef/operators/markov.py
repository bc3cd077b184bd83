"""Page conversion probability from a Markov chain of page-to-page moves.

Moves are counted in Spark: consecutive steps of a visit (see
:mod:`clickreef.operators.sequences`, which splits long visits by time slice)
plus one final move per visit to BUY or EXIT. The summed-up moves of a site of
ordinary size are solved exactly on the driver; for larger sites an iterative
solver works on them as DataFrames, so there is no limit on the pages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names, with_pages
from clickreef.operators.sequences import consecutive_pairs, rows_before_first
from clickreef.session import checkpointed

BUY = -1
EXIT = -2


def page_moves(cs: Clickstream) -> DataFrame:
    """``(from_page, to_page, moves)`` with BUY = -1 and EXIT = -2 as absorbing targets.

    Steps are located rows with a known type, ordered by (event_time,
    event_id), cut before the visit's first purchase, whatever page that is on.
    """
    v = cs.vocabulary
    ev = cs.events.select("event_id", "visit_id", "page_id", "event_type", "event_time").filter(
        F.col("visit_id").isNotNull()
    )
    named = with_event_names(ev, cs.event_types, "inner")
    steps = with_pages(named, cs.pages, "inner", columns=["page_name"])
    cut = rows_before_first(steps, named, F.col("event_name") == v.purchase, table=cs.events)
    inner = consecutive_pairs(cut, "visit_id", ["page_id"], table=cs.events).select(
        F.col("first.page_id").alias("from_page"), F.col("second.page_id").alias("to_page")
    )
    ends = cut.groupBy("visit_id").agg(
        F.max_by("page_id", F.struct("event_time", "event_id")).alias("from_page"),
        F.max("_first").isNotNull().alias("_buys"),
    )
    last = ends.select("from_page", F.when(F.col("_buys"), F.lit(BUY)).otherwise(F.lit(EXIT)).alias("to_page"))
    return inner.unionByName(last).groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))


def absorption_probabilities(moves: list[tuple[int, int, int]]) -> dict[int, float]:
    """Solve ``x_i = P(i, BUY) + sum_j P(i, j) x_j`` for every page with outgoing moves.

    Pages that cannot reach BUY get 0.
    """
    pages = sorted({f for f, _, _ in moves})
    index = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    counts = np.zeros((n, n))
    to_buy = np.zeros(n)
    totals = np.zeros(n)
    for f, t, c in moves:
        i = index[f]
        totals[i] += c
        if t == BUY:
            to_buy[i] += c
        elif t in index:
            counts[i, index[t]] += c
    q = counts / totals[:, None]
    b = to_buy / totals
    # Pages from which BUY is reachable (reverse reachability from BUY).
    reach = b > 0
    changed = True
    while changed:
        new = reach | ((q > 0) & reach[None, :]).any(axis=1)
        changed = bool((new != reach).any())
        reach = new
    x = np.zeros(n)
    idx = np.flatnonzero(reach)
    if idx.size:
        sub = np.eye(idx.size) - q[np.ix_(idx, idx)]
        x[idx] = np.linalg.solve(sub, b[idx])
    return {p: float(min(1.0, max(0.0, x[index[p]]))) for p in pages}


def pages_reaching_buy(shares: DataFrame) -> DataFrame:
    """Pages (``page``) from which a purchase can be reached over any number of moves, found backwards from it."""
    found = checkpointed(shares.where(F.col("to_page") == BUY).select(F.col("from_page").alias("page")).distinct())
    newest = found
    while not newest.isEmpty():
        before = shares.join(newest.select(F.col("page").alias("to_page")), "to_page").select(F.col("from_page").alias("page")).distinct()
        newest = checkpointed(before.join(found, "page", "left_anti"))
        found = checkpointed(found.union(newest))
    return found


def absorption_in_spark(moves: DataFrame, tolerance: float = 1e-10, most_rounds: int = 1000) -> DataFrame:
    """The same solution as :func:`absorption_probabilities` for any number of pages, as ``page`` and ``x``.

    A stabilised biconjugate gradient: each half round joins the moves with one number for each page and
    adds up by page, so nothing but a few sums reaches the driver. Every half round is checkpointed.
    """
    totals = moves.groupBy("from_page").agg(F.sum("moves").alias("total"))
    shares = checkpointed(moves.join(totals, "from_page").select("from_page", "to_page", (F.col("moves") / F.col("total")).alias("share")))
    reach = pages_reaching_buy(shares)
    inner = shares.join(reach.withColumnRenamed("page", "to_page"), "to_page").select("from_page", "to_page", "share")

    def step(state: DataFrame, vector: str, result: str) -> DataFrame:
        """Add ``result``: ``vector`` less its mean over each page's next pages."""
        ahead = inner.join(state.select(F.col("page").alias("to_page"), vector), "to_page")
        ahead = ahead.groupBy(F.col("from_page").alias("page")).agg(F.sum(F.col("share") * F.col(vector)).alias("ahead"))
        joined = state.join(ahead, "page", "left").withColumn(result, F.col(vector) - F.coalesce("ahead", F.lit(0.0)))
        return checkpointed(joined.drop("ahead"))

    def dots(state: DataFrame, *pairs: tuple[str, str]) -> list[float]:
        return [value or 0.0 for value in state.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).first()]

    buying = shares.where(F.col("to_page") == BUY).select(F.col("from_page").alias("page"), "share")
    start = reach.join(buying, "page", "left").select("page", F.lit(0.0).alias("x"), F.coalesce("share", F.lit(0.0)).alias("r"))
    state = checkpointed(start.select("*", F.col("r").alias("r0"), F.col("r").alias("p")))
    rho, size = dots(state, ("r0", "r"), ("r", "r"))
    for _ in range(most_rounds):
        if size <= tolerance**2:
            break
        state = step(state, "p", "v")
        alpha = rho / dots(state, ("r0", "v"))[0]
        state = step(state.withColumn("s", F.col("r") - alpha * F.col("v")), "s", "t")
        ts, tt = dots(state, ("t", "s"), ("t", "t"))
        omega = ts / tt if tt else 0.0
        moved = state.select(
            "page", (F.col("x") + alpha * F.col("p") + omega * F.col("s")).alias("x"), (F.col("s") - omega * F.col("t")).alias("r"), "r0", "p", "v"
        )
        after, size = dots(moved, ("r0", "r"), ("r", "r"))
        if omega and abs(after) > 1e-12 * size:
            onward = F.col("r") + after / rho * alpha / omega * (F.col("p") - omega * F.col("v"))
            state, rho = moved.select("page", "x", "r", "r0", onward.alias("p")), after
        else:  # the search directions ran out: begin again from here
            state, rho = moved.select("page", "x", "r", F.col("r").alias("r0"), F.col("r").alias("p")), size
    else:
        raise RuntimeError(f"no solution after {most_rounds} rounds")
    return totals.select(F.col("from_page").alias("page")).join(state.select("page", "x"), "page", "left").fillna(0.0, ["x"])


def page_conversion_probability(cs: Clickstream, driver_pages: int = 2_000) -> DataFrame:
    """Per page with outgoing moves: the probability a visitor there eventually buys.

    Sites of up to ``driver_pages`` pages are solved directly, from at most that number squared of summed-up moves;
    larger ones in Spark, to the same result.
    """
    moves = checkpointed(page_moves(cs))
    if moves.select("from_page").distinct().count() <= driver_pages:
        solved = absorption_probabilities([(r[0], r[1], r[2]) for r in moves.collect()])
        probs = cs.events.sparkSession.createDataFrame(sorted(solved.items()), "page int, x double")
    else:
        probs = absorption_in_spark(moves)
    names = cs.pages.select(F.col("page_id").alias("page"), "page_name")
    return probs.join(names, "page").select(
        F.col("page").alias("page_id"), "page_name", F.least(F.greatest("x", F.lit(0.0)), F.lit(1.0)).alias("purchase_probability")
    )
