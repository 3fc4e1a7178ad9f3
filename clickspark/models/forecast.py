"""Week-ahead forecast of hourly event volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
)
from clickspark.operators.events import arrival_time
from clickspark.operators.rows import compute_once
from clickspark.workspace import materialize_with_metrics

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Weighted percentiles need integer frequencies, so weights are scaled by this factor, with a minimum of 1.
_VOTES = 1000


def forecast_traffic(
    events: DataFrame, cutoff: datetime, half_life_weeks: float = 8
) -> DataFrame:
    """Return the `forecast`, `actual` and `last_week` counts for each hour of the week starting at `cutoff`.

    The model multiplies weekly seasonality by a level with a damped trend. Both are fitted on every non-empty
    week before the cutoff, with a weight that halves every `half_life_weeks`. Counts are square-root transformed
    to stabilize their variance, and medians keep the fit robust to past spikes and outages.
    """
    hour = F.col("hour")
    event_hours = compute_once(
        events,
        "hour",
        F.floor(
            micros_between(timestamp_literal(cutoff), arrival_time()) / to_micros(HOUR)
        ),
    )
    hourly_counts, metrics = materialize_with_metrics(
        event_hours.filter(hour < HOURS_PER_WEEK)
        .groupBy("hour")
        .agg(F.count("*").alias("events")),
        first_hour=F.least(F.min("hour"), F.lit(0)),
    )
    weeks = (
        hourly_counts.select(F.floor(hour / HOURS_PER_WEEK).alias("week"))
        .union(events.sparkSession.range(-1, 1))
        .distinct()
    )
    calendar = weeks.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    calendar = calendar.withColumn(
        "hour", F.col("week") * HOURS_PER_WEEK + F.col("slot")
    ).filter(hour >= metrics["first_hour"])
    weight = 2 ** (F.col("week") / half_life_weeks)
    series = (
        calendar.join(hourly_counts, "hour", "left")
        .fillna(0)
        .withColumn("weight", weight)
    )

    def count_events_in_week(week: int) -> Column:
        return F.sum(F.when(F.col("week") == week, F.col("events")).otherwise(0))

    observed = series.groupBy("slot").agg(
        count_events_in_week(0).alias("actual"),
        count_events_in_week(-1).alias("last_week"),
    )
    return observed.join(_fit_forecast(series.filter(hour < 0)), "slot", "left").select(
        F.timestamp_add("hour", F.col("slot"), timestamp_literal(cutoff)).alias(
            "hour_start"
        ),
        "actual",
        "last_week",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def _fit_forecast(history: DataFrame) -> DataFrame:
    """Return the `forecast` for each `slot` (hour of week) of week 0, fitted on hourly `events` in earlier weeks."""
    sqrt_count = F.sqrt("events")
    slot = F.col("slot")
    week = F.col("week")
    level = F.col("level")

    def smoothed_median(value: Column, partition_by: Column | None = None) -> Column:
        """Return the mean of the weighted 40th, 50th and 60th percentiles."""
        quantiles = F.percentile(
            value, [0.4, 0.5, 0.6], F.floor(_VOTES * F.col("weight")) + 1
        )
        quantiles = (
            quantiles
            if partition_by is None
            else quantiles.over(Window.partitionBy(partition_by))
        )
        return (
            F.aggregate(quantiles, F.lit(0.0), lambda acc, quantile: acc + quantile) / 3
        )

    def weighted_mean(value: Column) -> Column:
        weight = F.when(F.isnotnull("level"), F.col("weight"))
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    fitted = (
        history.withColumn("daily", smoothed_median(sqrt_count, slot % HOURS_PER_DAY))
        .withColumn(
            "shape",
            F.col("daily")
            * smoothed_median(
                F.try_divide(sqrt_count, "daily"), F.floor(slot / HOURS_PER_DAY)
            ),
        )
        .withColumn("level", smoothed_median(F.try_divide(sqrt_count, "shape"), week))
        .withColumn("residual", F.try_divide(sqrt_count, "level") - F.col("shape"))
    )
    week_variance = F.nullifzero(
        F.round(weighted_mean(week * week) - weighted_mean(week) ** 2, 9)
    )
    slope = (
        weighted_mean(week * level) - weighted_mean(week) * weighted_mean(level)
    ) / week_variance
    trend = weighted_mean(level) - slope * weighted_mean(week)
    fitted, level_estimates = materialize_with_metrics(
        fitted, latest=F.max_by(level, week), trend=trend
    )
    slot_stats = fitted.groupBy("slot").agg(
        F.max("shape").alias("shape"),
        smoothed_median(F.col("residual")).alias("habit"),
        (F.avg("residual") ** 2).alias("signal"),
        (F.var_samp("residual") / F.count("*")).alias("noise"),
    )
    # Shrink each slot's median residual (`habit`) by the share of these effects attributable to week-to-week noise.
    shrinkage_factor = slot_stats.agg(
        F.greatest(1 - F.try_divide(F.avg("noise"), F.avg("signal")), F.lit(0.0))
    ).scalar()
    valid_levels = [
        value for value in level_estimates.values() if value is not None
    ] or [1.0]
    sqrt_forecast = (
        sum(valid_levels)
        / len(valid_levels)
        * (F.col("shape") + shrinkage_factor * F.coalesce("habit", F.lit(0.0)))
    )
    return slot_stats.select(
        "slot", F.round(F.greatest(sqrt_forecast, F.lit(0.0)) ** 2, 3).alias("forecast")
    )
