"""Tests for model accuracy on held-out data and for data leakage across the training cutoff."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from clickspark.functions.times import timestamp_literal
from clickspark.models.automation import score_devices
from clickspark.models.forecast import forecast_traffic
from clickspark.models.intents import cluster_intents
from clickspark.models.orders import predict_orders
from clickspark.models.recommendations import (
    NUM_FACTORS,
    top_k_products,
    recommend_products,
)
from clickspark.models.segments import segment_customers
from clickspark.operators.events import arrival_time
from clickspark.plans import sql
from clickspark.plans.models import ONE_WEEK_CUTOFF, TWO_WEEK_CUTOFF
from clickspark.sources.captures import read_events
from tests.support import at, connect_duckdb, event, create_events_df, create_df, rows


@pytest.fixture(scope="module")
def events(spark, data_root):
    return read_events(spark, f"{data_root}/sf0.1")


def test_order_predictions_meet_auc_threshold(events):
    predictions = predict_orders(events, TWO_WEEK_CUTOFF).collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in predictions if row.ordered == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75


def test_segments_are_compact_and_ordered_by_activity(events):
    table = np.array(
        rows(
            segment_customers(events),
            "views",
            "searches",
            "cart_adds",
            "orders",
            "segment",
        )
    )
    features = np.log1p(table[:, :4])
    labels = table[:, 4]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    events_df = create_events_df(
        spark, [event(customer_id=customer) for customer in (1, 1, 2, 3)]
    )
    assert rows(segment_customers(events_df), "customer_id", "segment") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_recommendations_outperform_popularity_baseline(events, data_root):
    with connect_duckdb(f"{data_root}/sf0.1") as conn:
        interactions = conn.sql(f"""
            SELECT DISTINCT customer_id, product, arrival_date < '2025-01-06' FROM {sql.CUSTOMER_ARRIVALS}
            WHERE product IS NOT NULL""").fetchall()
    history, holdout = (
        {row[:2] for row in interactions if row[2] == before_cutoff}
        for before_cutoff in (True, False)
    )
    products, customer_counts = np.unique(
        [product for _, product in history], return_counts=True
    )
    top_products = products[np.argsort(-customer_counts, kind="stable")].tolist()
    baseline = {
        pair
        for customer in {customer for customer, _ in history}
        for pair in [
            (customer, product)
            for product in top_products[:300]
            if (customer, product) not in history
        ][:10]
    }
    recommendations = set(
        rows(recommend_products(events, ONE_WEEK_CUTOFF), "customer_id", "product")
    )
    assert len(recommendations & holdout) >= 2.5 * len(baseline & holdout)


def test_forecast_outperforms_seasonal_naive_baseline(events):
    _, actual, last_week, forecast = np.array(
        rows(forecast_traffic(events, ONE_WEEK_CUTOFF))
    ).T
    assert np.abs(forecast - actual).mean() <= 0.8 * np.abs(last_week - actual).mean()


def test_forecast_learns_weekly_seasonality_and_ignores_outlier(spark):
    def get_event_count(hour):
        return 100 if hour == -200 else 25 if hour % 168 == 5 else 4

    history = [
        event(arrived=at(hours=hour))
        for hour in range(-4 * 168, 0)
        for _ in range(get_event_count(hour))
    ]
    forecast = dict(
        rows(
            forecast_traffic(create_events_df(spark, history), at()),
            "hour_start",
            "forecast",
        )
    )
    assert forecast.pop(at(hours=5)) > 12
    assert all(abs(value - 4) < 0.5 for value in forecast.values())


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (predict_orders, ["customer_id", "score"]),
        (recommend_products, ["customer_id", "place", "product"]),
        (forecast_traffic, ["hour_start", "forecast"]),
    ],
)
def test_events_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, data_root, model, columns
):
    events_df = read_events(spark, f"{data_root}/sf0.01")
    cutoff = datetime(2024, 12, 30)
    history_df = events_df.filter(arrival_time() < timestamp_literal(cutoff))
    assert rows(model(events_df, cutoff), *columns) == rows(
        model(history_df.repartition(3), cutoff), *columns
    )


def test_flags_declared_bots_and_slow_crawler_but_not_customers(spark, events):
    # Simulate a crawler that fetches one page every ten minutes with a browser user agent.
    pages = (f"https://shop.example/product/{100200 + n}" for n in range(80))
    crawler_events = [
        event(n, time=at(minutes=10 * n), ip="192.0.2.7", page=page)
        for n, page in enumerate(pages)
    ]
    devices = score_devices(
        events.unionByName(create_events_df(spark, crawler_events))
    ).collect()
    assert {
        row.automated
        for row in devices
        if "bot/" in row.user_agent or row.ip == "192.0.2.7"
    } == {True}
    assert np.mean([row.automated for row in devices if row.signed_in]) < 0.002


def test_synonyms_share_intent_without_token_overlap(spark):
    rng = random.Random(2)
    synonyms = {"sofa": ["sofa", "couch", "settee"], "torch": ["torch", "flashlight"]}
    clicks = [
        event(
            n,
            "search_click",
            query=term,
            ip=str(n),
            product=rng.choice([99, *range(10 * category, 10 * category + 6)]),
        )
        for category, terms in enumerate(synonyms.values())
        for rank, term in enumerate(terms)
        for n in range(40 - 10 * rank)
    ]
    unclicked_searches = [
        event(1, "search", query=query) for query in ("Red  COUCH", "opening hours")
    ]
    expected = {term: intent for intent, terms in synonyms.items() for term in terms}
    actual = dict(
        rows(
            cluster_intents(create_events_df(spark, clicks + unclicked_searches)),
            "term",
            "intent",
        )
    )
    assert actual == expected | {"red couch": "sofa", "opening hours": "opening hours"}


def test_intent_clustering_isolates_noise_terms_and_splits_on_unicode_whitespace(
    events,
):
    intents = dict(rows(cluster_intents(events), "term", "intent"))
    assert (intents["null"], intents["100% wool"]) == ("null", "100% wool")
    assert intents["oak\u00a0stool"] == intents["stool"]
    assert sum(size > 10 for size in Counter(intents.values()).values()) == 16


def test_oldest_of_twenty_training_weeks_affects_predictions(spark):
    rng = random.Random(3)
    event_types = ["page_view"] * 60 + ["placed_order"]
    history = [
        event(
            1,
            rng.choice(event_types),
            arrived=at(hours=hour),
            customer_id=int(40 ** rng.random()),
        )
        for hour in range(-20 * 168, 0)
        for _ in range(rng.randrange(1, 4))
    ]
    oldest_events = [
        record
        for record in history
        if record["metadata"]["timestamp"] < str(at(weeks=-19))
    ]
    baseline_df = create_events_df(spark, history)
    oversampled_df = create_events_df(spark, history + oldest_events * 3)
    assert rows(forecast_traffic(baseline_df, at())) != rows(
        forecast_traffic(oversampled_df, at())
    )
    assert rows(predict_orders(baseline_df, at())) != rows(
        predict_orders(oversampled_df, at())
    )


def test_top_k_products_matches_brute_force_ranking(spark):
    rng = np.random.default_rng(4)
    factors = rng.integers(0, 9, (460, NUM_FACTORS)) * (
        rng.random((460, NUM_FACTORS)) < 0.2
    )
    user_factors = factors[:60]
    item_factors = factors[60:]
    user_factors[0], user_factors[1], popularity = (
        0,
        1,
        rng.integers(1, 5, 400).tolist(),
    )
    seen = {
        2: range(400),
        3: range(395),
        4: np.argsort(-item_factors @ user_factors[4])[:300].tolist(),
    }
    expected = []
    for customer, scores in enumerate(user_factors @ item_factors.T):
        unseen = sorted(
            set(range(400)) - set(seen.get(customer, ())),
            key=lambda p: (-scores[p], -popularity[p], p),
        )
        expected += [
            (customer, rank, product) for rank, product in enumerate(unseen[:10], 1)
        ]

    customers_df = create_df(
        spark, "customer_id long, liking array<float>", enumerate(user_factors.tolist())
    )
    products_df = create_df(
        spark,
        "product long, pairs long, appeal array<float>",
        zip(range(400), popularity, item_factors.tolist()),
    )
    history_df = create_df(
        spark,
        "customer_id long, product long",
        [(c, p) for c, products in seen.items() for p in products],
    )
    assert rows(top_k_products(customers_df, products_df, history_df, 10)) == expected
