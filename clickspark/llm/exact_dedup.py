"""Skew-tolerant exact deduplication that scales even when one text makes up a large share of the corpus."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.documents import DEFAULT_FIELDS, DocumentFields
from clickspark.operators.skew import SALT_COLUMN, HotKeys, join_salted
from clickspark.workspace import materialize, materialize_with_metrics


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Return each input row's id, the `keep_id` and `group_size` of its duplicate group, `kept` and `digest`.

    Among rows with identical normalized text, the one with the largest id is kept. The digest is only a
    shuffle and join key. Every stage compares the full content, so hash collisions never merge different texts.

    Null text is treated as empty. A row with a null id counts towards its group but is never kept, and a
    group with only null ids has a null `keep_id`. Repeated rows are each counted and get the same `kept` value.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.col(fields.id).alias("id"), normalize(fields.content()).alias("content")
    )
    texts = texts.withColumn("digest", digest(F.col("content")))
    doc_digests = materialize(texts.drop("content"))
    hot_keys = HotKeys.of(doc_digests, ["digest"])
    groups = materialize(_combine(texts, hot_keys))

    colliding_digests = (
        groups.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    collisions, metrics = materialize_with_metrics(
        colliding_digests, digests=F.count("*")
    )
    if metrics["digests"]:
        non_colliding = join_salted(
            doc_digests,
            groups.join(collisions, "digest", "left_anti"),
            ["digest"],
            ["id"],
            hot=hot_keys,
        )
        with_groups = non_colliding.unionByName(
            _assign_groups_by_content(texts.join(collisions, "digest", "left_semi"))
        )
    else:
        with_groups = join_salted(doc_digests, groups, ["digest"], ["id"], hot=hot_keys)
    is_kept = F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False))
    return with_groups.select(
        F.col("id").alias(fields.id),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def _combine(texts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the `digest`, `keep_id` and `group_size` of each distinct text in three stages.

    1. Each task deduplicates its own rows on the map side of the first aggregation. The salt is derived
       from the partition id, so all copies of a text within a partition become one row.
    2. Those rows are aggregated by salted digest.
    3. The partial aggregates are merged across salts. Only hot digests have multiple salts, so all
       other texts are shuffled just once.
    """
    salted = hot_keys.in_one_lane(
        hot_keys.marked(texts, "salted"), F.spark_partition_id()
    )
    partials = salted.groupBy("digest", SALT_COLUMN, "salted", "content").agg(
        *_group_aggregates()
    )
    partials = materialize(
        partials.withColumn("content", F.when(F.col("salted"), F.col("content")))
    )
    hot_groups = (
        partials.filter("salted")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    columns = ["digest", "keep_id", "group_size"]
    return (
        partials.filter(~F.col("salted"))
        .select(columns)
        .union(hot_groups.select(columns))
    )


def _assign_groups_by_content(texts: DataFrame) -> DataFrame:
    """Assign rows with colliding digests to duplicate groups by comparing their full content."""
    groups = texts.groupBy("digest", "content").agg(*_group_aggregates())
    return join_salted(
        texts, groups, ["digest", "content"], ["id"], hot=HotKeys.of(texts, ["digest"])
    ).drop("content")


def _group_aggregates() -> list[Column]:
    return [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
