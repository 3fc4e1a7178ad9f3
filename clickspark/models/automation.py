"""Bot detection based on browsing behaviour, regardless of the reported user agent."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.times import micros_between
from clickspark.operators.events import (
    DEVICE_COLUMNS,
    PAGE_VIEW,
    distinct_events,
    flatten,
    is_customer,
    is_page_view,
    is_type,
)
from clickspark.operators.rows import join_totals
from clickspark.operators.timeline import with_time_slices, with_next_row
from clickspark.workspace import materialize, materialize_with_metrics

# Higher values indicate automation. Only the last signal depends on speed, so slow crawlers are detected too.
SIGNALS = (
    "only_views",
    "no_referrers",
    "no_revisits",
    "obscure_pages",
    "steady_pace",
    "fast_pace",
)

# The combined z-score at which a device scores 0.5.
SUSPICION_THRESHOLD = 3.0

# Z-scores are clipped to this range to limit the influence of any single signal.
_SIGNAL_RANGE = (-1.0, 4.0)
_MIN_VARIANCE = 1e-4


def score_devices(events: DataFrame) -> DataFrame:
    """Score each device from 0 (human) to 1 (automated) and report its strongest signal.

    Devices with signed-in customers form the baseline. Regressions fitted on them estimate each signal's
    mean and variance given a device's event count. The per-signal z-scores are then combined, so a
    handful of events is never enough to flag a device.
    """
    log_event_count = F.log("events")
    devices, mean_fits = materialize_with_metrics(
        _compute_device_signals(events),
        **{
            name: _fit_linear_regression(_when_signed_in(F.col(name)), log_event_count)
            for name in SIGNALS
        },
    )
    residuals = {
        name: F.col(name) - _predict_linear(mean_fits[name], log_event_count)
        for name in SIGNALS
    }
    inverse_event_count = 1 / F.col("events")
    variance_fits = devices.agg(
        *(
            _fit_linear_regression(
                _when_signed_in(residuals[name] ** 2), inverse_event_count
            )
            for name in SIGNALS
        )
    ).first()

    min_z, max_z = _SIGNAL_RANGE
    clipped_z_scores = {}
    for name, (between_device_var, within_device_var) in zip(
        SIGNALS, variance_fits, strict=True
    ):
        variance = _predict_linear(
            [max(between_device_var, _MIN_VARIANCE), max(within_device_var, 0.0)],
            inverse_event_count,
        )
        z_score = F.coalesce(residuals[name] / F.sqrt(variance), F.lit(0.0))
        clipped_z_scores[name] = F.least(
            F.greatest(z_score, F.lit(min_z)), F.lit(max_z)
        )

    combined_z_score = sum(F.col(name) for name in SIGNALS) / math.sqrt(len(SIGNALS))
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("excess"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return devices.withColumns(clipped_z_scores).select(
        *DEVICE_COLUMNS,
        "events",
        "signed_in",
        F.round(1 / (1 + F.exp(2 * (SUSPICION_THRESHOLD - combined_z_score))), 6).alias(
            "score"
        ),
        (combined_z_score > SUSPICION_THRESHOLD).alias("automated"),
        F.when(top_signal["excess"] > 0, top_signal["name"]).alias("main_signal"),
    )


def _compute_device_signals(events: DataFrame) -> DataFrame:
    """Return one row per device with its count of distinct `events` and the raw value of each signal."""
    # Hash devices and pages to reduce shuffle size; at worst, a collision adds noise to a score.
    flat_events = flatten(events).withColumn("device", F.xxhash64(*DEVICE_COLUMNS))
    deduped_events = materialize(
        distinct_events(
            flat_events,
            "device",
            "event_time",
            F.when(is_page_view(), F.xxhash64("address")).alias("page"),
            is_type(PAGE_VIEW).alias("view"),
            F.isnull("referrer").alias("unreferred"),
        ).drop("id")
    )
    event_signals = deduped_events.groupBy("device").agg(
        F.count("*").alias("events"),
        (F.count_if("view") / F.count("*")).alias("only_views"),
        (F.count_if("unreferred") / F.count("*")).alias("no_referrers"),
    )

    visits = (
        deduped_events.filter(F.isnotnull("page"))
        .groupBy("device", "page")
        .agg(F.count("*").alias("views"))
    )
    devices_per_page = visits.groupBy("page").agg(F.count("*").alias("audience"))
    page_signals = (
        join_totals(visits, devices_per_page, ["page"])
        .groupBy("device")
        .agg(
            (F.count("*") / F.sum("views")).alias("no_revisits"),
            F.avg(-F.log("audience")).alias("obscure_pages"),
        )
    )

    event_times = (
        deduped_events.filter(F.isnotnull("event_time"))
        .select("device", "event_time")
        .distinct()
    )
    consecutive_times = with_next_row(
        with_time_slices(event_times, ["device"], ["event_time"]),
        ["device"],
        ["event_time"],
    )
    log_gap = F.log(micros_between(F.col("event_time"), F.col("next.event_time")))
    timing_signals = consecutive_times.groupBy("device").agg(
        (-F.stddev(log_gap)).alias("steady_pace"), (-F.avg(log_gap)).alias("fast_pace")
    )

    devices = flat_events.groupBy("device", *DEVICE_COLUMNS).agg(
        F.bool_or(is_customer()).alias("signed_in")
    )
    return (
        devices.join(event_signals, "device")
        .join(page_signals, "device", "left")
        .join(timing_signals, "device", "left")
    )


def _when_signed_in(value: Column) -> Column:
    return F.when(F.col("signed_in"), value)


def _fit_linear_regression(y: Column, x: Column) -> Column:
    """Return an aggregate that regresses y on x, as [intercept, slope]. The slope is 0 if x has no variance."""
    intercept = F.coalesce(F.regr_intercept(y, x), F.avg(y), F.lit(0.0))
    return F.array(intercept, F.coalesce(F.regr_slope(y, x), F.lit(0.0)))


def _predict_linear(coefficients: list[float], x: Column) -> Column:
    intercept, slope = coefficients
    return intercept + slope * x
