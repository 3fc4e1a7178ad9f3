"""Collaborative filtering recommendations of products that a customer has not seen yet."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickspark.functions.times import timestamp_literal
from clickspark.operators.events import customer_events
from clickspark.operators.rows import top_per_group
from clickspark.operators.skew import join_salted
from clickspark.operators.timeline import with_running_total
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

NUM_FACTORS = 16

_PAIRS_PER_BLOCK = (20_000, 5_000_000)
_INDEXING_BUCKETS = 1009
_PRODUCTS_PER_CHUNK = 32
_DEPTH_GROWTH = 8


def recommend_products(
    events: DataFrame, cutoff: datetime, places: int = 10, seed: int = 0
) -> DataFrame:
    """Recommend unseen products to each customer, training only on events that arrived before `cutoff`.

    Implicit ALS (Hu et al., 2008) learns non-negative latent factors, which `top_k_products` uses for ranking.
    """
    interactions = customer_events(events, "arrival_time", only=F.isnotnull("product"))
    history, metrics = materialize_with_metrics(
        interactions.filter(F.col("arrival_time") < timestamp_literal(cutoff))
        .select("customer_id", "product")
        .distinct(),
        pairs=F.count("*"),
    )
    if not metrics["pairs"]:
        return history.select("customer_id", F.lit(1).alias("place"), "product")
    return top_k_products(
        *_fit_latent_factors(history, metrics["pairs"], seed), history, places
    )


def top_k_products(
    customers: DataFrame, products: DataFrame, history: DataFrame, places: int
) -> DataFrame:
    """Return each customer's exact top k products (k = `places`), excluding those in their `history`.

    The score is the dot product of the user factors (`liking`) and item factors (`appeal`). Ties are broken by
    higher popularity (`pairs`), then by lower product id. Scoring every pair would be quadratic, so this uses the
    threshold algorithm (Fagin et al., 2003): products are ranked once per factor, and the lists for a customer's
    positive factors are scanned to increasing depth. The next entries of those lists give an upper bound on the
    score of any unscanned product, and a customer is done once their k-th product beats that bound. An extra
    list, ranked by popularity, resolves ties.
    """
    product_chunks = _chunk_ranked_products(products)
    pending = materialize(customers.select("customer_id", "liking"))
    list_ids = F.sequence(F.lit(0), F.lit(NUM_FACTORS))
    active_list_ids = F.filter(
        list_ids, lambda factor: (factor == NUM_FACTORS) | (F.get("liking", factor) > 0)
    )
    results = []
    previous_rankings = []
    start_chunk = 0
    end_chunk = 1
    while True:
        chunk_ids = F.sequence(F.lit(start_chunk), F.lit(end_chunk - 1)).cast(
            "array<long>"
        )
        chunk_requests = pending.withColumn(
            "taste", F.explode(active_list_ids)
        ).withColumn("shelf", F.explode(chunk_ids))
        customer_chunks = join_salted(
            chunk_requests, product_chunks, ["taste", "shelf"], ["customer_id"]
        )
        scored = customer_chunks.select(
            "customer_id", "liking", F.inline("products")
        ).withColumn("score", _predicted_score(F.col("appeal")))
        candidates = scored.drop("liking", "appeal")
        for ranking in previous_rankings:
            candidates = candidates.union(
                ranking.filter(~F.col("done")).select(candidates.columns)
            )
        unseen_candidates = candidates.distinct().join(
            history, ["customer_id", "product"], "left_anti"
        )
        top_k = top_per_group(
            unseen_candidates,
            ["customer_id"],
            [F.desc("score"), F.desc("pairs"), F.asc("product")],
            places,
        )

        next_entries = dict(
            product_chunks.filter(F.col("shelf") == end_chunk)
            .select("taste", F.col("products")[0])
            .collect()
        )
        flagged_top_k = materialize(
            _with_done_flag(top_k, pending, next_entries, places)
        )
        results.append(
            materialize(
                flagged_top_k.filter("done").select("customer_id", "place", "product")
            )
        )
        remaining = pending.join(results[-1], "customer_id", "left_anti")
        previous_pending, (pending, metrics) = pending, materialize_with_metrics(
            remaining, customers=F.count("*")
        )
        release_materialized(previous_pending, *previous_rankings)
        if not metrics["customers"] or not next_entries:
            release_materialized(product_chunks, pending, flagged_top_k)
            return reduce(DataFrame.union, results)
        previous_rankings = [flagged_top_k]
        start_chunk = end_chunk
        end_chunk = end_chunk * _DEPTH_GROWTH


def _predicted_score(item_factors: Column) -> Column:
    return sum(
        F.col("liking")[factor].cast("double") * item_factors[factor]
        for factor in range(NUM_FACTORS)
    )


def _with_done_flag(
    top_k: DataFrame, pending: DataFrame, next_entries: dict[int, Row], places: int
) -> DataFrame:
    """Add `done`, which is true if no unscanned product, from `next_entries` onwards, can change the customer's top k."""
    if not next_entries:
        return top_k.withColumn("done", F.lit(True))
    upper_bound = _predicted_score(
        F.lit(
            [
                next_entries[factor].appeal[factor] if factor in next_entries else 0.0
                for factor in range(NUM_FACTORS)
            ]
        )
    )
    next_most_popular = next_entries[NUM_FACTORS]
    wins_ties = (F.col("pairs") > next_most_popular.pairs) | (
        F.col("pairs") == next_most_popular.pairs
    ) & (F.col("product") < next_most_popular.product)
    kth_beats_bound = (F.col("place") == places) & (
        (F.col("score") > upper_bound) | (F.col("score") == upper_bound) & wins_ties
    )
    done = F.bool_or(kth_beats_bound).over(Window.partitionBy("customer_id"))
    return top_k.join(pending, "customer_id").withColumn("done", done).drop("liking")


def _fit_latent_factors(
    history: DataFrame, num_pairs: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return customers with their user factors (`liking`) and products with their item factors (`appeal`)."""
    customers = _assign_integer_ids(history, "customer_id", "user")
    products = _assign_integer_ids(history, "product", "item")
    ratings = history.join(customers, "customer_id").join(products, "product")
    min_block_size, max_block_size = _PAIRS_PER_BLOCK
    num_blocks = max(
        min(
            history.sparkSession.sparkContext.defaultParallelism,
            2 + num_pairs // min_block_size,
        ),
        num_pairs // max_block_size,
    )
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=6,
        regParam=0.05,
        implicitPrefs=True,
        alpha=3.0,
        nonnegative=True,
        seed=seed,
    )
    model = als.setNumBlocks(num_blocks).fit(
        ratings.select("user", "item", F.lit(1.0).alias("rating"))
    )
    return (
        customers.join(model.userFactors.toDF("user", "liking"), "user"),
        products.join(model.itemFactors.toDF("item", "appeal"), "item"),
    )


def _assign_integer_ids(history: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return each value of `key_col` with its count of `pairs` and a unique 32-bit id, which ALS requires."""
    bucket = F.pmod(F.hash(key_col), F.lit(_INDEXING_BUCKETS))
    integer_id = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key_col)) - 1
    ) * _INDEXING_BUCKETS + bucket
    return materialize(
        history.groupBy(key_col)
        .agg(F.count("*").alias("pairs"))
        .withColumn(id_col, integer_id)
    )


def _chunk_ranked_products(products: DataFrame) -> DataFrame:
    """Build a descending product list per factor (`taste`), plus a last one by popularity, split into chunks (`shelf`)."""
    ranking_values = F.array_append(
        F.col("appeal").cast("array<double>"), F.col("pairs").cast("double")
    )
    exploded = products.select(
        "product",
        "pairs",
        "appeal",
        F.posexplode(ranking_values).alias("taste", "strength"),
    )
    sort_order = [F.desc("strength"), F.asc("product")]
    # Products with a zero factor value are omitted from that factor's list, so an exhausted list implies a value of 0.
    range_partitioned = exploded.filter(F.col("strength") > 0).repartitionByRange(
        "taste", *sort_order
    )
    sliced = materialize(range_partitioned.withColumn("slice", F.spark_partition_id()))
    ranked = with_running_total(sliced, ["taste"], sort_order, F.lit(1))
    chunk_id = F.floor((F.col("running_total") - 1) / _PRODUCTS_PER_CHUNK).alias(
        "shelf"
    )
    entry = F.struct("product", "pairs", "appeal").alias("entry")
    entries = F.sort_array(F.collect_list(F.struct("running_total", entry)))
    product_chunks = materialize(
        ranked.groupBy("taste", chunk_id).agg(entries["entry"].alias("products"))
    )
    release_materialized(sliced)
    return product_chunks
