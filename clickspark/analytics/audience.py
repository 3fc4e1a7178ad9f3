"""Active user, retention and reach metrics.

The exact reports first reduce events to one row per customer and day. This bounds each customer's
window partition to one row per calendar day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.functions import sketches
from clickspark.operators.events import customer_events, flatten
from clickspark.operators.rows import repartition_small_input
from clickspark.sources.tables import AppendTable
from clickspark.workspace import materialize

WEEK_DAYS = 7
MONTH_DAYS = 30

# Aggregation levels of `users_by_day_and_type`, indexed by Spark's grouping id.
_GROUPING_LEVELS = ("day_type", "day", "type", "all")


def users_by_day_and_type(events: DataFrame) -> DataFrame:
    """Count events and distinct customers by day key and type, with both subtotals and the grand total."""
    # Pre-aggregate so that the four grouping sets expand per-customer counts rather than raw events.
    customer_counts = (
        flatten(events)
        .groupBy("day_key", "type", "customer_id")
        .agg(F.count("*").alias("events"))
    )
    # A zero-count row with null keys guarantees a grand total even for empty input.
    placeholder_row = events.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("events")
    )
    cube = customer_counts.unionByName(placeholder_row, allowMissingColumns=True).cube(
        "day_key", "type"
    )
    totals = cube.agg(
        F.lit(list(_GROUPING_LEVELS))[F.grouping_id()].alias("level"),
        F.sum("events").alias("events"),
        F.sum(F.when(F.isnull("customer_id"), F.col("events")).otherwise(0)).alias(
            "anonymous_events"
        ),
        F.count_distinct("customer_id").alias("unique_users"),
    )
    return totals.filter((F.col("events") > 0) | (F.col("level") == "all")).select(
        "level", "day_key", "type", "events", "anonymous_events", "unique_users"
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and rolling 30-day active users for each event date with activity.

    Each active day starts an interval that runs up to the customer's next active day. These intervals
    never overlap, so their counts can be summed, which avoids a rolling distinct count.
    """
    active_days = _get_active_days(events, "event_time")
    days_to_next = F.datediff(F.lead("day").over(_customer_window()), "day")
    intervals = active_days.select(
        "day", F.least(days_to_next, F.lit(MONTH_DAYS)).alias("length")
    )
    interval_counts = intervals.groupBy("day", "length").agg(
        F.count("*").alias("customers")
    )
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )

    def count_active(window_days: int) -> Column:
        return F.sum(F.when(F.col("age") < window_days, F.col("customers")))

    rolling_counts = exploded.groupBy(F.date_add("day", "age").alias("event_date")).agg(
        count_active(1).alias("daily_users"),
        count_active(WEEK_DAYS).alias("weekly_users"),
        count_active(MONTH_DAYS).alias("monthly_users"),
        (count_active(1) / count_active(MONTH_DAYS)).alias("stickiness"),
    )
    return rolling_counts.filter(F.isnotnull("daily_users"))


def new_and_returning_users(
    events: DataFrame, lapse_days: int = WEEK_DAYS
) -> DataFrame:
    """Count customers per arrival date as new, returning, or reactivated after more than `lapse_days`."""
    active_days = _get_active_days(events, "arrival_time")
    with_gaps = active_days.withColumn(
        "pause", F.datediff("day", F.lag("day").over(_customer_window()))
    )
    return with_gaps.groupBy(F.col("day").alias("arrival_date")).agg(
        F.count("*").alias("active_users"),
        F.count_if(F.isnull("pause")).alias("new_users"),
        F.count_if(F.col("pause") <= lapse_days).alias("returning_users"),
        F.count_if(F.col("pause") > lapse_days).alias("revived_users"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of customers first seen in the same week."""
    arrivals = customer_events(events, "arrival_time")
    active_weeks = arrivals.select(
        "customer_id", F.trunc("arrival_time", "week").alias("week")
    ).distinct()
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    weeks_after = (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    counts = cohorts.groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(
        F.count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohort_stats = counts.select(
        "cohort_week", "weeks_after", cohort_size.alias("cohort_size"), "active_users"
    )
    return cohort_stats.withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def daily_sketches(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Build a mergeable distinct-count `sketch` of customers for each `day`."""
    by_day = customer_events(events, time_col).groupBy(F.to_date(time_col).alias("day"))
    return by_day.agg(sketches.audience_sketch("customer_id").alias("sketch"))


def sketch_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table for `daily_sketches`. Late events may append another sketch for a day; readers merge them."""
    return AppendTable(spark, path, "day date, sketch binary")


def reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per week, per month and overall by merging daily sketches."""
    starts = {
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches_df.withColumns(starts).unpivot(
        ["day", "sketch"], list(starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.count_distinct("day").alias("active_days"),
        sketches.estimate_audience_size(sketches.merged_sketch("sketch")).alias(
            "approx_users"
        ),
    )


def audience_overlap(sketches_df: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of days in `daily_sketches`.

    Each day is paired with later calendar dates through an equi-join. The cost depends only on the
    number of days, not on the number of events or customers.
    """
    daily = materialize(sketches_df)
    later_days = F.explode(F.sequence("first_date", "last_date"))
    pairs = (
        daily.select(
            F.col("day").alias("first_date"),
            daily.agg(F.max("day")).scalar().alias("last_date"),
        )
        .select("first_date", later_days.alias("second_date"))
        .filter(F.col("second_date") > F.col("first_date"))
        .join(
            repartition_small_input(daily, "day").toDF("second_date", "second_sketch"),
            "second_date",
        )
        .join(daily.toDF("first_date", "first_sketch"), "first_date")
    )
    estimates = pairs.select(
        "first_date",
        "second_date",
        sketches.estimate_union_size("first_sketch", "second_sketch").alias(
            "approx_either"
        ),
        sketches.estimate_intersection_size("first_sketch", "second_sketch").alias(
            "approx_both"
        ),
    )
    return estimates.withColumn("approx_both", F.least("approx_both", "approx_either"))


def _get_active_days(events: DataFrame, time_col: str) -> DataFrame:
    return (
        customer_events(events, time_col)
        .select("customer_id", F.to_date(time_col).alias("day"))
        .distinct()
    )


def _customer_window():
    return Window.partitionBy("customer_id").orderBy("day")
