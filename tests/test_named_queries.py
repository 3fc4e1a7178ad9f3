"""Test every named query against its reference SQL or a brute-force check on sample, edge-case and empty captures."""

from __future__ import annotations

import inspect
import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickspark.plans import named_queries, sql
from clickspark.plans.commerce import SEARCH_TERM_QUALITY_SQL
from clickspark.plans.ingestion import INGEST_EVENT_FILES_SQL
from clickspark.plans.unique_users import DAILY_UNIQUE_USERS_SQL
from tests.awkward import generate_edge_case_tables, write_capture
from tests.support import assert_same_rows, connect_duckdb

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
CHECKS = {}


def check(function):
    """Register a check for the query of the same name, for queries with no single equivalent SQL statement."""
    CHECKS[function.__name__] = function
    return function


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def capture(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    return write_capture(
        tmp_path_factory.mktemp(request.param),
        generate_edge_case_tables() if request.param == "awkward" else {},
    )


@pytest.fixture(scope="module")
def results(request, spark, capture):
    """Yield futures for the selected queries, run concurrently on one session as a scheduler would run them."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_result"
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, capture).collect(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_result(name, capture, results):
    result = results[name].result()
    with connect_duckdb(capture) as conn:
        if SQL_STATEMENTS[name]:
            expected = conn.sql(SQL_STATEMENTS[name])
            assert not result or list(result[0].asDict()) == expected.columns
            assert_same_rows(result, expected.fetchall())
        else:
            CHECKS[name](result, lambda statement: conn.sql(statement).fetchall())


def assert_estimates_within_tolerance(result, expected, rel_tol=0.05):
    """Assert that the last column is within a relative tolerance and all other columns match exactly."""
    exact_by_key = {row[:-1]: row[-1] for row in expected}
    assert Counter(tuple(row[:-1]) for row in result) == Counter(exact_by_key.keys())
    for *key, estimate in result:
        assert (
            abs(estimate - exact_by_key[tuple(key)])
            <= rel_tol * exact_by_key[tuple(key)]
        )


@check
def ingest_requests(result, fetch):
    expected = fetch(
        f"""
        SELECT request_id, pos, if(error IS NULL, 'raw', 'invalid'), error,
               if(error IS NULL, {sql.framed_hex(1, sql.RAW_FIELD_TYPES)}, NULL) FROM {sql.ELEMENTS}"""
    )
    assert_same_rows(
        [(r.request_id, r.pos, r.route, r.error, r.value_hex) for r in result], expected
    )

    id_pairs = {(row.request_id, row.correlation_id) for row in result}
    assert (
        len(id_pairs)
        == len({request_id for request_id, _ in id_pairs})
        == len({correlation_id for _, correlation_id in id_pairs if correlation_id})
    )

    bodies = dict(fetch("SELECT request_id, body FROM collect_requests"))
    for row in result:
        if row.error:
            # Compare reprs to distinguish 1.0 from 1.
            assert repr(json.loads(row.payload)) == repr(
                json.loads(bodies[row.request_id])[row.pos]
            )
        else:
            assert row.payload is None


@check
def stream_ingest_event_files(result, fetch):
    assert_same_rows(
        [row[:4] for row in result],
        fetch(f"SELECT * EXCLUDE id FROM ({INGEST_EVENT_FILES_SQL})"),
    )
    assert all((row.payload is None) == (row.error is None) for row in result)
    payload_counts = Counter(
        (row.file_name, row.payload) for row in result if row.error
    )
    assert (
        payload_counts.items()
        <= Counter(fetch("SELECT file_name, line_text FROM event_lines")).items()
    )


@check
def stream_dedupe_events(result, fetch):
    source_rows = set(fetch(f"SELECT {sql.FIELDS}, correlation_id FROM {sql.ENRICHED}"))
    assert_same_rows([row[:-1] for row in result], {row[:-1] for row in source_rows})
    assert set(map(tuple, result)) <= source_rows


@check
def daily_unique_users_approx(result, fetch):
    assert_estimates_within_tolerance(result, fetch(DAILY_UNIQUE_USERS_SQL))


@check
def stream_daily_unique_users_approx(result, fetch):
    customer_events_sql = f"{sql.ENRICHED} WHERE customer_id IS NOT NULL"
    assert_estimates_within_tolerance(
        result,
        fetch(
            f"SELECT day_key, count(*), count(DISTINCT customer_id) FROM {customer_events_sql} GROUP BY 1"
        ),
    )


@check
def period_users_from_summaries(result, fetch):
    expected = fetch(f"""
        SELECT grain, start::DATE, count(DISTINCT event_date), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                     unnest([date_trunc('week', event_date), date_trunc('month', event_date), NULL]) AS start
              FROM {sql.CUSTOMER_EVENTS}) GROUP BY 1, 2""")
    assert_estimates_within_tolerance(result, expected)


@check
def audience_overlap_approx(result, fetch):
    audiences = fetch(
        f"SELECT arrival_date, list(customer_id) FROM {sql.CUSTOMER_ARRIVALS} GROUP BY 1"
    )
    customers_by_day = {day: set(customers) for day, customers in audiences}
    assert sorted(row[:2] for row in result) == sorted(
        (a, b) for a in customers_by_day for b in customers_by_day if a < b
    )
    for first_day, second_day, approx_union, approx_overlap in result:
        exact_union = len(customers_by_day[first_day] | customers_by_day[second_day])
        assert abs(approx_union - exact_union) <= 0.05 * exact_union
        assert (
            abs(
                approx_overlap
                - len(customers_by_day[first_day] & customers_by_day[second_day])
            )
            <= 0.03 * exact_union
        )
        assert 0 <= approx_overlap <= approx_union


@check
def delay_percentiles_approx(result, fetch):
    groups = fetch(f"""
        SELECT day, stage, list(delay)
        FROM (SELECT {sql.RECORD_TS}::DATE AS day, unnest(['collect', 'enrich']) AS stage,
                     unnest([epoch_us(arrival_time) - epoch_us(event_time),
                             epoch_us(record_ts) - epoch_us(arrival_time)]) AS delay
              FROM {sql.ENRICHED}) WHERE delay IS NOT NULL GROUP BY ALL""")
    assert_same_rows(
        [row[:3] for row in result],
        [(day, stage, len(delays)) for day, stage, delays in groups],
    )
    delays_by_group = {(day, stage): sorted(delays) for day, stage, delays in groups}
    for day, stage, size, *percentiles in result:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_group[day, stage], 1)
                if delay == value
            ]
            assert any(
                abs(rank - quantile * size) <= 0.005 * size + 1 for rank in ranks
            )


@check
def hot_keys_approx(result, fetch):
    events = fetch(
        "SELECT type, event.customer_id, event.ip, event.product FROM latest_events"
    )
    fields = ("type", "customer_id", "ip", "product")
    exact_counts = Counter(
        (name, str(value))
        for row in events
        for name, value in zip(fields, row)
        if value is not None
    )
    approx_counts = {(row.field, row.field_value): row.approx_events for row in result}
    assert len(approx_counts) == len(result)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(events)
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.004 * len(events)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(events)


@check
def predict_customer_orders(result, fetch):
    expected = fetch(
        f"""
        SELECT customer_id, bool_or(type = 'placed_order' AND arrival_date BETWEEN '2024-12-30' AND '2025-01-12')
        FROM {sql.CUSTOMER_ARRIVALS} GROUP BY 1 HAVING min(arrival_date) < '2024-12-30'"""
    )
    assert_same_rows([(row.customer_id, row.ordered) for row in result], expected)
    assert all(0 <= row.score <= 1 for row in result)


@check
def segment_customers(result, fetch):
    event_types = ("page_view", "search", "add_to_cart", "placed_order")
    counts_sql = ", ".join(
        f"count(*) FILTER (type = '{event_type}')" for event_type in event_types
    )
    expected = fetch(
        f"SELECT customer_id, {counts_sql} FROM {sql.EVENTS} WHERE customer_id IS NOT NULL GROUP BY 1"
    )
    assert_same_rows([row[:-1] for row in result], expected)
    assert {row.segment for row in result} <= {0, 1, 2, 3}
    assert len({row[1:] for row in result}) == len({row[1:-1] for row in result})


@check
def recommend_products(result, fetch):
    history = dict(
        fetch(
            f"""SELECT customer_id, list(DISTINCT product) FROM {sql.CUSTOMER_ARRIVALS}
                  WHERE product IS NOT NULL AND arrival_date < '2025-01-06' GROUP BY 1"""
        )
    )
    all_products = set().union(*history.values())
    recommendations = defaultdict(dict)
    for customer, rank, product in result:
        recommendations[customer][rank] = product
    assert sum(map(len, recommendations.values())) == len(result)
    assert recommendations.keys() <= history.keys()
    for customer, seen in history.items():
        unseen = all_products - set(seen)
        products_by_rank = recommendations[customer]
        assert sorted(products_by_rank) == list(range(1, min(10, len(unseen)) + 1))
        assert len(unseen & set(products_by_rank.values())) == len(products_by_rank)


@check
def forecast_hourly_traffic(result, fetch):
    expected = fetch(f"""
        WITH counts AS (
            SELECT date_trunc('hour', arrival_time) AS hour, count(*) AS events FROM {sql.EVENTS} GROUP BY 1)
        SELECT range, coalesce(now.events, 0), coalesce(earlier.events, 0)
        FROM range(TIMESTAMP '2025-01-06', TIMESTAMP '2025-01-13', INTERVAL 1 HOUR)
        LEFT JOIN counts AS now ON now.hour = range
        LEFT JOIN counts AS earlier ON earlier.hour = range - INTERVAL 7 DAYS""")
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.forecast < float("inf") for row in result)


@check
def score_automated_devices(result, fetch):
    devices = fetch(
        f"""SELECT ip, user_agent, count(*), count(customer_id) > 0
                        FROM (SELECT DISTINCT {sql.FIELDS} FROM {sql.EVENTS}) GROUP BY 1, 2"""
    )
    assert_same_rows([row[:4] for row in result], devices)
    assert all(
        0 <= row.score <= 1 and row.automated == (row.score > 0.5) for row in result
    )


@check
def cluster_search_intents(result, fetch):
    terms = fetch(f"SELECT term, searches, clicks FROM ({SEARCH_TERM_QUALITY_SQL})")
    assert_same_rows([(row.term, row.searches, row.clicks) for row in result], terms)
    cluster_sizes = Counter(row.intent for row in result)
    intent_by_term = {row.term: row.intent for row in result}
    assert all(
        row.intent_terms == cluster_sizes[row.intent]
        and intent_by_term[row.intent] == row.intent
        for row in result
    )
