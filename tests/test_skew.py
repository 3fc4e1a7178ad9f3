"""Tests that salted joins match unsalted joins and distribute hot keys across salt buckets."""

import pytest
from pyspark.sql import functions as F

from clickspark.operators.skew import SALT_COLUMN, HotKeys, join_salted
from tests.support import rows


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(800).selectExpr("id % 400 AS key", "id AS value")
    assert rows(join_salted(skewed, lookup_df, ["key"], ["id"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_only_hot_key_is_salted_and_buckets_stay_below_average_partition_size(skewed):
    bucket_counts_df = (
        HotKeys.of(skewed, ["key"])
        .in_one_lane(skewed, "id")
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert set(rows(bucket_counts_df.filter(F.col(SALT_COLUMN) > 0), "key")) == {(0,)}
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 6000 / 8
