"""Tests for sketch accuracy on inputs far too large for the sketches to represent exactly."""

import pytest
from pyspark.sql import functions as F

from clickspark.analytics import audience, quality, traffic
from clickspark.operators.unique_users import estimate_daily_users
from clickspark.schemas import ENRICHED_EVENT
from tests.support import rows

NUM_ROWS = 600_000


@pytest.fixture(scope="module")
def events(spark):
    """Three days of events with 200,000 customers per day and 50% overlap between consecutive days."""
    day_expr = "string(date_add(DATE '2024-12-30', int(id div 200000)))"
    ip_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 260 = 1 THEN 'warm' ELSE string(id) END"
    event_expr = f"struct({ip_expr} AS ip, id - 100000 * (id div 200000) AS customer_id, {day_expr} AS timestamp) AS event"
    ids_df = spark.range(NUM_ROWS, numPartitions=70)
    return ids_df.selectExpr(
        "id", event_expr, f"struct({day_expr} AS timestamp) AS metadata"
    ).to(ENRICHED_EVENT.spark_type)


def test_daily_estimates_are_accurate_and_unaffected_by_duplicates_or_order(events):
    estimates = rows(estimate_daily_users(events), "day_key", "unique_users")
    assert [users for _, users in estimates] == pytest.approx([200_000] * 3, rel=0.03)
    assert (
        rows(
            estimate_daily_users(events.union(events).coalesce(3)),
            "day_key",
            "unique_users",
        )
        == estimates
    )


def test_bounded_size_sketches_estimate_reach_and_overlap(events):
    sketches_df = audience.daily_sketches(events)
    assert all(
        size < 130 * 1024 for (size,) in rows(sketches_df.select(F.length("sketch")))
    )
    reach = [users for *_, users in rows(audience.reach_by_period(sketches_df))]
    assert reach == pytest.approx([400_000, 300_000, 200_000, 400_000], rel=0.03)
    overlap = [
        size for row in rows(audience.audience_overlap(sketches_df)) for size in row[2:]
    ]
    assert overlap == pytest.approx(
        [300_000, 100_000, 400_000, 0, 300_000, 100_000], abs=9_000
    )


def test_detects_hot_keys_in_long_tail_distribution(events):
    ((field, value, count),) = rows(traffic.find_hot_keys(events))
    assert (field, value) == ("ip", "hot")
    assert count == pytest.approx(NUM_ROWS / 200, abs=0.0005 * NUM_ROWS)


def test_delay_percentiles_return_observed_values_beyond_double_precision(events):
    min_timestamp_df = events.withColumn(
        "metadata", F.col("metadata").withField("timestamp", F.lit("0001-01-01"))
    )
    records_df = min_timestamp_df.withColumn(
        "record_ts", F.timestamp_micros(2 * F.col("id") + 1)
    )
    row = quality.delay_percentiles(records_df).filter("stage = 'enrich'").first()
    for quantile, delay in zip((0.5, 0.9, 0.99), row[-3:], strict=True):
        rank, remainder = divmod(delay - 62_135_596_800_000_000, 2)
        assert remainder == 1
        assert rank == pytest.approx(quantile * NUM_ROWS, abs=0.003 * NUM_ROWS)
