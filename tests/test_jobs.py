"""Jobs without a single SQL statement: checked by round trips, brute force,
tolerances and held-out accuracy."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickreef.operators import markov, quality
from clickreef.operators.cleaning import clean_events as clean_rows
from clickreef.plans import analytics, cleaning, tables
from clickreef.sources.csv_lookups import LOOKUP_FILES, parse_csv_bodies
from clickreef.sources.tables import load_clickstream
from tests.conftest import duck_for


def test_build_tables_reruns_and_counts_what_it_stored(spark, sf0001):
    out = tempfile.mkdtemp(prefix="clickreef-build-")
    first = {r["table_name"]: r["row_count"] for r in tables.build_tables(spark, sf0001, out).collect()}
    second = {r["table_name"]: r["row_count"] for r in tables.build_tables(spark, sf0001, out).collect()}
    assert first == second
    assert set(first) == {"enriched_events", "product_funnel", "category_funnel", "visit_summary"}
    assert first["enriched_events"] == tables.enriched_events(spark, sf0001).count()
    assert first["visit_summary"] == spark.read.parquet(os.path.join(out, "visit_summary")).count()
    assert spark.read.parquet(os.path.join(out, "table_row_counts")).count() == 5


def test_clean_job_accounts_for_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="clickreef-clean-")
    report = cleaning.run_clean_events(spark, odd, out).first()
    assert report["rows_read"] == report["rows_quarantined"] + report["rows_removed_as_copies"] + report[
        "rows_written"
    ]
    assert report["rows_quarantined"] > 0 and report["rows_removed_as_copies"] > 0
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.filter(F.col("reason").isNull()).count() == 0


def test_conversion_probabilities_are_the_same_on_driver_and_in_spark(spark, sf0001):
    cs = load_clickstream(spark, sf0001)
    direct, spread = ({r.page_id: r.purchase_probability for r in markov.page_conversion_probability(cs, most).collect()} for most in (2000, 0))
    assert direct.keys() == spread.keys() and max(abs(direct[p] - spread[p]) for p in direct) < 1e-7
    # made-up moves: 1 and 2 only lead to each other, 3 buys half the time and otherwise goes to 1
    moves = spark.createDataFrame([(1, 2, 5), (2, 1, 5), (3, markov.BUY, 1), (3, 1, 1)], "from_page int, to_page int, moves bigint")
    assert {r.page: round(r.x, 9) for r in markov.absorption_in_spark(moves).collect()} == {1: 0.0, 2: 0.0, 3: 0.5}


def test_stored_tables_are_new_or_replaced(spark, sf0001):
    from pyspark.errors import AnalysisException

    from clickreef.plans import visits

    path = os.path.join(tempfile.mkdtemp(prefix="clickreef-store-"), "table")
    stored = tables.store_enriched_events(spark, sf0001, path).count()
    with pytest.raises(AnalysisException):
        tables.store_enriched_events(spark, sf0001, path)
    assert stored == tables.enriched_events(spark, sf0001).count()
    assert visits.store_visit_summary(spark, sf0001, path).count() == visits.store_visit_summary(spark, sf0001, path).count() < stored


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    cs = load_clickstream(spark, folder)
    approx = {r["event_date"]: r for r in quality.approx_daily_visitors(cs.events).collect()}
    con = duck_for(folder)
    exact = con.execute(
        """
        SELECT CAST(event_time AS DATE),
               count(DISTINCT CASE WHEN NOT regexp_full_match(coalesce(cookie_id, ''), '\\s*') THEN cookie_id END),
               count(DISTINCT visit_id)
        FROM site_events GROUP BY 1
        """
    ).fetchall()
    assert len(exact) == len(approx)
    for day, cookies, visits in exact:
        assert abs(approx[day]["visitors"] - cookies) <= 0.05 * cookies
        assert abs(approx[day]["visits"] - visits) <= 0.05 * visits
    by_page = {r["page_name"]: r["cookies"] for r in quality.approx_distinct_cookies_by_page(cs).collect()}
    exact_pages = con.execute(
        """
        SELECT p.page_name,
               count(DISTINCT CASE WHEN NOT regexp_full_match(coalesce(e.cookie_id, ''), '\\s*') THEN e.cookie_id END)
        FROM site_events e JOIN page_hierarchy p ON e.page_id = p.page_id GROUP BY 1
        """
    ).fetchall()
    assert len(exact_pages) == len(by_page)
    for name, cookies in exact_pages:
        assert abs(by_page[name] - cookies) <= 0.05 * cookies


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = quality.approx_visit_length_quantiles(load_clickstream(spark, sf001).events).first()
    con = duck_for(sf001)
    per_visit = con.execute(
        """
        SELECT count(*), (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6
        FROM site_events WHERE visit_id IS NOT NULL GROUP BY visit_id
        """
    ).fetchall()
    n = len(per_visit)
    for idx, name in ((0, "events"), (1, "duration")):
        values = np.sort(np.array([r[idx] for r in per_visit], dtype=float))
        for q, suffix in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = float(got[f"{name}_{suffix}"])
            lo = np.searchsorted(values, value, side="left")
            hi = np.searchsorted(values, value, side="right")
            assert hi > lo, "returned value must be a value of the measure"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _brute_force_chain(folder: str) -> dict[int, float]:
    con = duck_for(folder)
    rows = con.execute(
        """
        SELECT e.visit_id, p.page_id, t.event_name = 'Purchase'
        FROM site_events e
        LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
        JOIN event_types t ON e.event_type = t.event_type
        WHERE e.visit_id IS NOT NULL
        ORDER BY e.visit_id, e.event_time, e.event_id
        """
    ).fetchall()
    moves: dict[tuple[int, object], int] = {}
    visits: dict[str, list] = {}
    for visit, page, bought in rows:
        visits.setdefault(visit, []).append((page, bought))
    for steps in visits.values():
        cut = next((i for i, (_, b) in enumerate(steps) if b), None)
        pages = [p for p, _ in (steps if cut is None else steps[:cut]) if p is not None]
        for a, b in zip(pages, pages[1:]):
            moves[(a, b)] = moves.get((a, b), 0) + 1
        if pages:
            end = "BUY" if cut is not None else "EXIT"
            moves[(pages[-1], end)] = moves.get((pages[-1], end), 0) + 1
    pages = sorted({a for a, _ in moves})
    totals = {p: sum(c for (a, _), c in moves.items() if a == p) for p in pages}
    x = {p: 0.0 for p in pages}
    for _ in range(20000):
        new = {
            p: sum(c / totals[p] * (1.0 if b == "BUY" else 0.0 if b == "EXIT" else x.get(b, 0.0))
                   for (a, b), c in moves.items() if a == p)
            for p in pages
        }
        delta = max(abs(new[p] - x[p]) for p in pages)
        x = new
        if delta < 1e-12:
            break
    return x


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_page_conversion_matches_brute_force_value_iteration(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {r["page_id"]: r["purchase_probability"] for r in analytics.page_conversion_probability(spark, folder).collect()}
    want = _brute_force_chain(folder)
    assert set(got) == set(want)
    for p in want:
        assert abs(got[p] - want[p]) < 1e-6


def test_absorption_solver_on_a_hand_made_chain():
    # 1 -> 2 -> BUY, 1 -> EXIT, 3 -> 3 (a loop that never buys) -> EXIT
    moves = [(1, 2, 1), (1, markov.EXIT, 1), (2, markov.BUY, 1), (3, 3, 3), (3, markov.EXIT, 1)]
    x = markov.absorption_probabilities(moves)
    assert x == {1: 0.5, 2: 1.0, 3: 0.0}


def test_csv_parsing_fails_on_malformed_lines(spark):
    schema = LOOKUP_FILES["campaign_identifier.csv"]
    header = "campaign_id,products,campaign_name,start_date,end_date\r\n"
    good = header + '1,1,"Half Off, [Spring]",01-02-2025,28-02-2025\r\n'
    rows = parse_csv_bodies(spark.createDataFrame([(good,)], "body string"), schema).collect()
    assert rows[0]["campaign_name"] == "Half Off, [Spring]"
    assert rows[0]["start_date"].isoformat() == "2025-02-01"
    for bad in ("1,1,Short\r\n", "1,1,Name,31-02-2025,01-03-2025\r\n", "x,1,Name,01-02-2025,01-03-2025\r\n"):
        with pytest.raises(Exception):
            parse_csv_bodies(spark.createDataFrame([(header + bad,)], "body string"), schema).collect()


def test_csv_ingest_equals_lookup_tables_on_all_folders(spark):
    root = os.environ["TEST_DATA_DIR"]
    for name in ("sf0.001", "sf0.1", "odd"):
        folder = os.path.join(root, name)
        con = duck_for(folder)
        got = sorted(tables.csv_ingest_pages(spark, folder).collect())
        want = sorted(con.execute("SELECT * FROM page_hierarchy").fetchall())
        assert [tuple(r) for r in got] == want


def test_plans_broadcast_lookups_prune_columns_and_use_no_python(spark, sf001, capsys):
    from clickreef.operators import visits
    from clickreef.plans import funnels

    for df in (funnels.product_funnel(spark, sf001), visits.visit_summary_corrected(load_clickstream(spark, sf001))):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "page_url" not in plan and "received_time" not in plan


def test_skewed_visit_is_combined_before_the_shuffle(spark, sf001, capsys):
    from clickreef.plans import funnels

    funnels.product_funnel(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "partial_count" in plan or "partial_count_if" in plan


def test_copies_are_removed_without_sorting_before_the_shuffle(spark, sf001, capsys):
    cleaning.deduplicate_events(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_cleaning_does_not_sort_before_the_shuffle(spark, sf001, capsys):
    cs = load_clickstream(spark, sf001)
    clean_rows(cs.events, cs.event_types, cs.pages)[0].explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" in plan and "Sort" not in plan.split("Exchange hashpartitioning", 1)[1]


def test_cleaning_uses_more_tasks_for_a_longer_table(spark, sf001, capsys, monkeypatch):
    from clickreef.operators import spread

    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1000)
    cs = load_clickstream(spark, sf001)
    clean_rows(cs.events, cs.event_types, cs.pages)[0].explain()
    assert f", {-(-cs.events.count() // 1000)}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_moves_are_the_same_with_more_tasks_for_a_longer_table(spark, sf0001, capsys, monkeypatch):
    from clickreef.operators import spread

    cs = load_clickstream(spark, sf0001)
    few = sorted(markov.page_moves(cs).collect())
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    moves = markov.page_moves(cs)
    assert sorted(moves.collect()) == few
    moves.explain()
    assert f", {-(-cs.events.count() // 100)}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_trips_shuffle_only_the_columns_of_page_views(spark, sf001, capsys):
    from clickreef.operators import detours

    detours.page_views(load_clickstream(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "page_url" not in plan and "received_time" not in plan
    assert "event_name" in plan.split("Exchange", 1)[1]


def test_events_meet_users_before_names_widen_them(spark, sf001, capsys):
    from clickreef.operators import enrich

    enrich.enriched_events(load_clickstream(spark, sf001)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "_user_cookie" in joins[-1]


def test_duckdb_is_available_for_checks():
    assert duckdb.connect().execute("SELECT 1").fetchone() == (1,)
