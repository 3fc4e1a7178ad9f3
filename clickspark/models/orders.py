"""Order propensity model: predicts which customers will order soon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.times import DAY, timestamp_literal, to_micros, micros_between
from clickspark.operators.events import (
    ADD_TO_CART,
    PLACED_ORDER,
    SEARCH,
    customer_events,
    is_type,
)
from clickspark.workspace import materialize_with_metrics

# Half-life of the exponential decay applied to a customer's full history.
HALF_LIFE_DAYS = 56

_COUNTED_TYPES = {"orders": PLACED_ORDER, "cart_adds": ADD_TO_CART, "searches": SEARCH}


def predict_orders(
    events: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each customer seen before `cutoff` orders within the horizon.

    A logistic regression is trained on a snapshot taken one horizon earlier, so both features and labels
    predate the cutoff. Later events are only used for the actual outcome in the `ordered` column.
    """
    customer_activity = customer_events(events, "arrival_time")
    events_through_horizon = customer_activity.filter(
        F.col("arrival_time") < timestamp_literal(cutoff + timedelta(days=horizon_days))
    )
    day = F.floor(
        micros_between(timestamp_literal(cutoff), F.col("arrival_time"))
        / to_micros(DAY)
    )
    daily_counts, metrics = materialize_with_metrics(
        events_through_horizon.groupBy("customer_id", day.alias("day")).agg(
            F.count("*").alias("events"),
            *(
                F.count_if(is_type(event_type)).alias(name)
                for name, event_type in _COUNTED_TYPES.items()
            ),
        ),
        first_day=F.coalesce(F.min("day"), F.lit(0)),
    )
    score = _fit_propensity_model(
        _build_feature_snapshot(
            daily_counts, -horizon_days, horizon_days, metrics["first_day"]
        )
    )
    return _build_feature_snapshot(
        daily_counts, 0, horizon_days, metrics["first_day"]
    ).select("customer_id", score.alias("score"), "ordered")


def _build_feature_snapshot(
    daily_counts: DataFrame, snapshot_day: int, horizon_days: int, first_day: int
) -> DataFrame:
    """Build `features` for customers seen before `snapshot_day`, and the `ordered` label for the next horizon."""
    day = F.col("day")
    # Use rates rather than counts, since the training snapshot has a shorter history than the scoring snapshot.
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    effective_horizons = (
        (1 - decay ** max(1, snapshot_day - first_day)) / (1 - decay) / horizon_days
    )

    def decayed_rate(value: Column) -> Column:
        return (
            F.sum(
                F.when(
                    day < snapshot_day, value * decay ** (snapshot_day - 1 - day)
                ).otherwise(0)
            )
            / effective_horizons
        )

    last_seen = F.max(F.when(day < snapshot_day, day))
    features = F.array(
        *(F.log1p(decayed_rate(F.col(name))) for name in ("events", *_COUNTED_TYPES)),
        F.log1p(decayed_rate(F.lit(1))),
        F.log(snapshot_day - last_seen),
        # Add-to-cart share, smoothed towards a prior of 1/20 for customers with few events.
        (decayed_rate(F.col("cart_adds")) + 1) / (decayed_rate(F.col("events")) + 20),
    )
    customers = (
        daily_counts.filter(day < snapshot_day + horizon_days)
        .groupBy("customer_id")
        .agg(
            last_seen.alias("last_seen"),
            features.alias("features"),
            F.bool_or((day >= snapshot_day) & (F.col("orders") > 0)).alias("ordered"),
        )
    )
    return customers.filter(F.isnotnull("last_seen"))


def _fit_propensity_model(snapshot: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over `features`."""
    training_data, metrics = materialize_with_metrics(
        snapshot.select("features", F.col("ordered").cast("double").alias("label")),
        customers=F.count("*"),
        buyers=F.count_if(F.col("label") > 0),
    )
    if metrics["buyers"] in (0, metrics["customers"]):
        return F.lit((metrics["buyers"] + 1) / (metrics["customers"] + 2))
    model = LogisticRegression(regParam=0.02).fit(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )
    weighted_features = (
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    # Floating-point sums in the fit depend on task order, so round to make scores reproducible.
    return F.round(1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept)))), 6)
