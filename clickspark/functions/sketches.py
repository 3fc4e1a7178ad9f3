"""Mergeable, bounded-size sketches for approximate distinct customer counts.

These are Theta sketches (Dasgupta et al., 2016). They keep the 16,384 smallest hashes of a set, at
most 128 KiB. Smaller sets are counted exactly, and larger ones with a standard error of 0.8%. The
estimate depends only on the set, not on row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG2_ENTRIES = 14


def audience_sketch(customer_id: Column | str) -> Column:
    """Aggregate customer IDs into a sketch."""
    return F.theta_sketch_agg(customer_id, LOG2_ENTRIES)


def merged_sketch(sketch: Column | str) -> Column:
    """Aggregate sketches into the sketch of their union."""
    return F.theta_union_agg(sketch, LOG2_ENTRIES)


def estimate_audience_size(sketch: Column | str) -> Column:
    """Estimate the number of distinct customers."""
    return F.theta_sketch_estimate(sketch)


def estimate_union_size(left: Column | str, right: Column | str) -> Column:
    """Estimate the number of customers in either sketch."""
    return estimate_audience_size(F.theta_union(left, right, LOG2_ENTRIES))


def estimate_intersection_size(left: Column | str, right: Column | str) -> Column:
    """Estimate the number of customers in both sketches."""
    return estimate_audience_size(F.theta_intersection(left, right))
