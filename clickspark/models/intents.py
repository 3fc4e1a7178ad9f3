"""Search intent clustering: groups differently worded searches that lead to the same products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.analytics.commerce import searches
from clickspark.operators.events import DEVICE_COLUMNS, SEARCH, SEARCH_CLICK, is_type
from clickspark.operators.rows import join_totals
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Minimum number of clicking devices for a term to be labelled by its clicks rather than its words.
MIN_CLICKERS = 3
# A word predicts an intent only if more than this share of its uses falls in that intent.
MIN_WORD_SHARE = 0.5
# Minimum affinity between a term and its intent, relative to the average for the intent's terms.
MIN_RELATIVE_AFFINITY = 0.5


def cluster_intents(events: DataFrame) -> DataFrame:
    """Assign each search term an `intent`, named after the cluster's most frequent term.

    Terms and their clicked products are co-clustered by label propagation, which runs until bipartite
    modularity (Barber, 2007) stops improving; terms are never compared pairwise.
    A term whose clicks are spread over many intents gets no click-based label. Rare terms have too few clicks,
    so they are labelled by the words they share with frequent terms. `basis` records how a term was labelled:
    'clicks', 'words' or, for an unclustered term, 'none'.
    """
    clicked_product = F.when(is_type(SEARCH_CLICK), F.col("product"))
    term_product_stats, metrics = materialize_with_metrics(
        searches(events)
        .groupBy("term", clicked_product.alias("product"))
        .agg(
            F.count_if(is_type(SEARCH)).alias("searches"),
            F.count_if(is_type(SEARCH_CLICK)).alias("clicks"),
            # Count devices rather than clicks, so that one busy terminal or script cannot define an intent.
            F.count_distinct(*DEVICE_COLUMNS).cast("double").alias("weight"),
        ),
        weight=F.coalesce(
            F.sum(F.when(F.isnotnull("product"), F.col("weight"))), F.lit(1.0)
        ),
    )
    click_labels = _propagate_labels(
        term_product_stats.filter(F.isnotnull("product")), metrics["weight"]
    )
    terms = term_product_stats.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.sum("clicks").alias("clicks")
    )
    has_min_support = F.col("term_weight") >= MIN_CLICKERS
    word_labels = _infer_labels_from_words(
        terms, click_labels.filter(has_min_support & F.isnotnull("label"))
    )

    label = F.coalesce(F.when(has_min_support, F.col("label")), "word_label")
    basis = F.when(has_min_support & F.isnotnull("label"), "clicks").when(
        F.isnotnull("word_label"), "words"
    )
    assignments = materialize(
        terms.join(click_labels, "term", "left")
        .join(word_labels, "term", "left")
        .select(
            *terms.columns, basis.otherwise("none").alias("basis"), label.alias("label")
        )
    )
    top_term = F.min(F.struct(-(F.col("searches") + F.col("clicks")), "term"))["term"]
    intent_names = assignments.groupBy("label").agg(
        top_term.alias("intent"), F.count("*").alias("intent_terms")
    )
    return join_totals(assignments, intent_names, ["label"], "left").select(
        "term",
        F.coalesce("intent", "term").alias("intent"),
        F.coalesce("intent_terms", F.lit(1)).alias("intent_terms"),
        "basis",
        "searches",
        "clicks",
    )


def _propagate_labels(clicks: DataFrame, total_weight: float) -> DataFrame:
    """Return each clicked term with its `term_weight` and cluster `label`, which is null if its affinity is too low.

    Each term's label is initialized to its highest-weighted product.
    """
    product_weights = clicks.groupBy("product").agg(
        F.sum("weight").alias("product_weight")
    )
    edges = materialize(
        join_totals(
            clicks.select("term", "product", "weight"), product_weights, ["product"]
        )
    )
    top_product = F.max(F.struct("weight", "product_weight", "product"))["product"]
    terms = materialize(
        edges.groupBy("term").agg(
            F.sum("weight").alias("term_weight"), top_product.alias("label")
        )
    )
    modularity = -float("inf")
    while True:
        updated_terms, metrics = materialize_with_metrics(
            _update_labels(terms, edges, total_weight),
            moved=F.count_if(F.col("label") != F.col("old_label")),
            modularity=F.round(F.sum("surplus") / total_weight, 9),
        )
        release_materialized(terms)
        terms = updated_terms
        if not metrics["moved"] or metrics["modularity"] <= modularity:
            break
        modularity = metrics["modularity"]
    release_materialized(edges)

    mean_affinities = terms.groupBy("label").agg(
        (F.sum("surplus") / F.sum("term_weight")).alias("usual_pull")
    )
    affinity = F.col("surplus") / F.col("term_weight")
    has_min_affinity = (affinity > 0) & (
        affinity >= MIN_RELATIVE_AFFINITY * F.col("usual_pull")
    )
    terms_with_means = join_totals(terms, mean_affinities, ["label"])
    return terms_with_means.select(
        "term", "term_weight", F.when(has_min_affinity, F.col("label")).alias("label")
    )


def _update_labels(
    terms: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    """Assign each term the neighbouring label with the highest modularity contribution (`surplus`)."""
    labelled_edges = edges.join(terms.select("term", "term_weight", "label"), "term")
    label_volumes = terms.groupBy("label").agg(F.sum("term_weight").alias("volume"))
    product_label_weights = labelled_edges.groupBy(
        "product", "product_weight", "label"
    ).agg(F.sum("weight").alias("held"))
    # A label is a candidate if its weight on the product is at least that expected by chance; at least one always is.
    is_candidate = F.col("held") * total_weight >= F.col("product_weight") * F.col(
        "volume"
    )
    candidate_labels = (
        join_totals(product_label_weights, label_volumes, ["label"])
        .filter(is_candidate)
        .drop("product_weight")
    )

    def exclude_own_weight(total_col: str, own_weight_col: str) -> Column:
        return F.col(total_col) - F.when(
            F.col("label") == F.col("old_label"), F.col(own_weight_col)
        ).otherwise(0)

    votes = F.sum(
        F.col("weight") * exclude_own_weight("held", "weight") / F.col("product_weight")
    )
    modularity_contribution = (
        F.col("votes")
        - F.col("term_weight")
        * exclude_own_weight("volume", "term_weight")
        / total_weight
    )
    # Updates are synchronous, so two terms would swap labels if the larger could join the smaller.
    is_move_allowed = F.struct("volume", "label") >= F.struct(
        "term_weight", "old_label"
    )
    best_candidate = F.max(
        F.struct(
            is_move_allowed,
            F.round(modularity_contribution, 9).alias("surplus"),
            "label",
        )
    )
    return (
        join_totals(
            labelled_edges.withColumnRenamed("label", "old_label"),
            candidate_labels,
            ["product"],
        )
        .groupBy("term", "term_weight", "old_label", "label", "volume")
        .agg(votes.alias("votes"))
        .groupBy("term", "term_weight", "old_label")
        .agg(
            best_candidate["label"].alias("label"),
            best_candidate["surplus"].alias("surplus"),
        )
    )


def _infer_labels_from_words(terms: DataFrame, labelled_terms: DataFrame) -> DataFrame:
    """Assign each term the `word_label` of its most predictive word, learned from `labelled_terms`."""
    word = F.explode(
        F.array_distinct(F.regexp_extract_all("term", F.lit(r"(?U)\S+"), 0))
    ).alias("word")
    word_label_weights = (
        labelled_terms.select(word, "label", "term_weight")
        .groupBy("word", "label")
        .agg(F.sum("term_weight").alias("uses"))
    )
    top_label = F.max(F.struct("uses", "label"))
    # Smooth the denominator so that a word seen in just one rare term does not get a high share.
    word_labels = word_label_weights.groupBy("word").agg(
        top_label["label"].alias("label"),
        (top_label["uses"] / (F.sum("uses") + MIN_CLICKERS)).alias("share"),
    )
    predictive_words = join_totals(
        terms.select("term", word),
        word_labels.filter(F.col("share") > MIN_WORD_SHARE),
        ["word"],
    )
    return predictive_words.groupBy("term").agg(
        F.max(F.struct("share", "label"))["label"].alias("word_label")
    )
