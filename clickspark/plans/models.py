"""Queries that train a model on the stored events and return its output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickspark.models import (
    automation,
    forecast,
    intents,
    orders,
    recommendations,
    segments,
)
from clickspark.sources.captures import read_events

# Models train on events that arrived before these cutoffs; later arrivals are held out for evaluation.
TWO_WEEK_CUTOFF = datetime(2024, 12, 30, tzinfo=UTC)
ONE_WEEK_CUTOFF = datetime(2025, 1, 6, tzinfo=UTC)


def predict_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the next two weeks, with the actual outcome."""
    return orders.predict_orders(read_events(spark, data_dir), TWO_WEEK_CUTOFF)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by browse, search, cart and order activity."""
    return segments.segment_customers(read_events(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per customer based on their interaction history."""
    return recommendations.recommend_products(
        read_events(spark, data_dir), ONE_WEEK_CUTOFF
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly event volume for the next week and return it with the actuals."""
    return forecast.forecast_traffic(read_events(spark, data_dir), ONE_WEEK_CUTOFF)


def score_automated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score per device to detect crawlers and scripts, including low-rate ones."""
    return automation.score_devices(read_events(spark, data_dir))


def cluster_search_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search terms into intents based on the products they lead to."""
    return intents.cluster_intents(read_events(spark, data_dir))
