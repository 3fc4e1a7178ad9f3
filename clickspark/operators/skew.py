"""Hot-key salting for joins and grouped operations that cannot rely on adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "lane"

_SALTS_PER_PARTITION = 2
_MIN_ROWS_PER_SALT = 64


class HotKeys:
    """Keys that would fill more than half a shuffle partition, with the number of salt buckets for each.

    `key_counts` has one row per key, with its `count`. For any data distribution, there are fewer than two
    such keys per shuffle partition, so the hot keys are always few enough to broadcast.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        total_salts = _SALTS_PER_PARTITION * int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_salt = key_counts.agg(
            F.greatest(F.sum("count") / total_salts, F.lit(_MIN_ROWS_PER_SALT))
        ).scalar()
        salt_counts = key_counts.select(
            *keys, F.ceil(F.col("count") / rows_per_salt).alias("lanes")
        )
        self._hot = F.broadcast(salt_counts.filter(F.col("lanes") > 1))

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per key. `df` should be cheap to rescan."""
        return cls(df.groupBy(*keys).count(), keys)

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that flags rows with a hot key."""
        return (
            self._with_lanes(df)
            .withColumn(output_col, F.col("lanes") > 1)
            .drop("lanes")
        )

    def in_one_lane(self, df: DataFrame, *salt_by: Column | str) -> DataFrame:
        """Assign each row a salt (`lane`) by hashing `salt_by`. Keys that are not hot always get salt 0."""
        return (
            self._with_lanes(df)
            .withColumn(SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), "lanes"))
            .drop("lanes")
        )

    def in_every_lane(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt (`lane`) of its key."""
        salts = F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)
        return (
            self._with_lanes(df).withColumn(SALT_COLUMN, F.explode(salts)).drop("lanes")
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return df.join(self._hot, self._keys, "left").fillna({"lanes": 1})


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, spreading hot keys across tasks by hashing `salt_by`.

    `how` must be 'inner' or a left join type. If `hot` is omitted, the keys of `df` are scanned twice.
    """
    hot = hot or HotKeys.of(df, keys)
    return (
        hot.in_one_lane(df, *salt_by)
        .join(hot.in_every_lane(lookup), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
