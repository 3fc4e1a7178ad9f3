"""Exact top-k search by inner product over a pivot-distance index (iDistance: Jagadish et al., 2005).

Vectors are keyed and sorted by their nearest pivot and their distance to it, so a key range is an annulus
around a pivot. By the triangle inequality, the distance from a query to any vector in an annulus is at least
the gap between the annulus and the query's distance to that pivot. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2,
that gap and the annulus's maximum norm give an upper bound on its scores. An annulus is pruned if its upper
bound is below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import expand_counts, run_offsets
from clickspark.operators.rows import top_per_group
from clickspark.operators.skew import join_salted
from clickspark.session import configure
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

PIVOT_SAMPLE_SIZE = 16_384
MAX_PIVOTS = 1024
ROWS_PER_PAGE = 16_384
QUERIES_PER_BLOCK = 4096

_ROWS_PER_ANNULUS = 256
_ROWS_PER_PIVOT = 2048
_MIN_PIVOTS = 8
_KMEANS_ITERATIONS = 5
# Bounds are relaxed by this fraction of the norms and distances involved, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Index of materialized `entries` in pages of consecutive keys, with a `directory` of each page's annuli."""

    pivots: np.ndarray
    entries: DataFrame
    directory: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivot_sample: int = PIVOT_SAMPLE_SIZE,
        rows_per_page: int = ROWS_PER_PAGE,
    ) -> PivotIndex:
        """Build an index over all rows. Only pivot selection uses a sample, of at most `pivot_sample` rows.

        Rows with a null id, a null vector, or a null or non-finite component are skipped. Short vectors are
        treated as zero-padded. Other columns are ignored. The id is the last sort key column, so any number
        of identical vectors is still distributed across pages.
        """
        configure(df.sparkSession)
        vectors, metrics = materialize_with_metrics(
            _select_valid_vectors(df, id_column, vector_column),
            count=F.count("*"),
            width=F.max(F.size("vector")),
        )
        sample = vectors.filter(
            F.pmod(F.xxhash64("id"), metrics["count"] // pivot_sample + 1) == 0
        ).limit(pivot_sample)
        points = _to_matrix(sample.toArrow()["vector"], metrics["width"] or 0)
        pivots = _choose_pivots(
            points, min(MAX_PIVOTS, _MIN_PIVOTS + metrics["count"] // _ROWS_PER_PIVOT)
        )

        sort_key = ["pivot", "distance", "id"]
        keyed = materialize(_assign_nearest_pivot(vectors, pivots).drop("distances"))
        ordered = keyed.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
        entries = materialize(
            ordered.withColumn(
                "page", F.floor(F.monotonically_increasing_id() / rows_per_page)
            )
        )
        release_materialized(vectors, keyed)
        annulus_stats = [
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
        ]
        return cls(
            pivots,
            entries,
            materialize(entries.groupBy("page", "pivot").agg(*annulus_stats)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to `k` top matches per query by inner product: `query_id`, `rank`, `vec_id` and `score`.

        Ties are broken by the smaller id. Scores are doubles, which are exact for integers below 2^53. Invalid
        queries, as defined in `build`, return no rows. Duplicate queries each get their own results, and duplicate
        entries are ranked separately. An empty index or empty query set returns an empty result.

        Each query first scans its home page, the one containing its own key. The k-th best score on that page
        is the threshold for pruning the remaining pages. Neither side is broadcast.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        keyed_queries = _assign_nearest_pivot(
            _select_valid_vectors(queries, id_column, vector_column), self.pivots
        )
        keyed_queries = materialize(
            keyed_queries.withColumn("query", F.monotonically_increasing_id())
        )
        scan = partial(
            self._scan,
            k=k,
            skip_own_id=skip_own_id,
            queries_per_block=queries_per_block,
        )

        pivot_pages = join_salted(
            keyed_queries.select("query", "pivot", "distance"),
            self.directory,
            ["pivot"],
            ["query"],
        )
        gap = F.greatest(
            F.col("inner") - F.col("distance"), F.col("distance") - F.col("outer")
        )
        home_pages = materialize(
            pivot_pages.groupBy("query").agg(
                F.min(F.struct(gap, "page"))["page"].alias("page")
            )
        )
        home_matches = scan(
            home_pages, keyed_queries.withColumn("floor", F.lit(-np.inf))
        )

        thresholds = home_matches.filter(F.col("place") == k).select(
            "query", F.col("score").alias("floor")
        )
        bounded_queries = keyed_queries.join(thresholds, "query", "left").fillna(
            {"floor": -np.inf}
        )
        bounded_queries = materialize(
            bounded_queries.join(home_pages.withColumnRenamed("page", "home"), "query")
        )
        pivot_distances = bounded_queries.select(
            "query",
            "norm",
            "floor",
            "home",
            F.posexplode("distances").alias("pivot", "distance"),
        )
        upper_bound = _score_upper_bound(
            *map(F.col, ["norm", "distance", "inner", "outer", "longest"]), F.greatest
        )
        candidate_pages = join_salted(
            pivot_distances, self.directory, ["pivot"], ["query"]
        ).filter(upper_bound >= F.col("floor"))
        remaining_pages = materialize(
            candidate_pages.filter(F.col("page") != F.col("home"))
            .select("query", "page")
            .distinct()
        )
        matches = home_matches.union(scan(remaining_pages, bounded_queries)).drop(
            "place"
        )
        release_materialized(
            keyed_queries, home_pages, bounded_queries, remaining_pages
        )
        return _top_k_per_query(matches, k).select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _scan(
        self,
        query_pages: DataFrame,
        queries: DataFrame,
        k: int,
        skip_own_id: bool,
        queries_per_block: int,
    ) -> DataFrame:
        """Return each query's top `k` entries on its pages. A task handles one page and one query block at a time."""
        pivots = self.pivots
        block_counts = query_pages.groupBy("page").agg(
            F.ceil(F.count("*") / queries_per_block).alias("blocks")
        )
        blocks = join_salted(query_pages, block_counts, ["page"], ["query"])
        blocks = blocks.select(
            "query", "page", F.pmod(F.xxhash64("query"), "blocks").alias("block")
        )
        query_blocks = blocks.join(
            queries.select("query", "id", "vector", "pivot", "norm", "floor"), "query"
        )
        page_replicas = block_counts.select(
            "page",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias(
                "block"
            ),
        )
        pages = self.entries.join(page_replicas, "page").withColumnsRenamed(
            {"page": "own_page", "block": "own_block"}
        )

        def scan_page(block: pa.Table, page: pa.Table) -> pa.Table:
            return search_page(block, page, pivots, k, skip_own_id)

        cogrouped = query_blocks.groupBy("page", "block").cogroup(
            pages.groupBy("own_page", "own_block")
        )
        matches = cogrouped.applyInArrow(
            scan_page, "query bigint, query_id bigint, vec_id bigint, score double"
        )
        return materialize(_top_k_per_query(matches, k))


def search_page(
    block: pa.Table, page: pa.Table, pivots: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Return a page's top `k` entries for each query in a block, among those scoring at least the query's `floor`.

    Queries that share a pivot scan the page's annuli together, in descending order of mean upper bound. A query
    skips any annulus whose upper bound is below its k-th best score, and the group stops early once all its
    queries can skip all remaining annuli.
    """
    page = page.sort_by([(name, "ascending") for name in ("pivot", "distance", "id")])
    ids, pivot, distance, norm = (
        page[name].to_numpy() for name in ("id", "pivot", "distance", "norm")
    )
    query_ids = block["id"].to_numpy()
    query_pivots = block["pivot"].to_numpy()
    vectors = _to_matrix(page["vector"], pivots.shape[1])
    queries = _to_matrix(block["vector"], pivots.shape[1])

    annulus_offsets = run_offsets(pivot, np.arange(len(ids)) // _ROWS_PER_ANNULUS)
    first = annulus_offsets[:-1]
    last = annulus_offsets[1:] - 1
    norms_and_distances = block["norm"].to_numpy()[:, None], _pairwise_distances(
        queries, pivots[pivot[first]]
    )
    upper_bounds = _score_upper_bound(
        *norms_and_distances,
        distance[first],
        distance[last],
        np.maximum.reduceat(norm, first),
        np.maximum,
    )

    # Initialize the top-k slots with a sentinel row that has the `floor` score and loses every tie.
    tie_order = np.append(np.argsort(np.argsort(ids)), len(ids))
    best_scores = np.repeat(block["floor"].to_numpy()[:, None], k, axis=1)
    best_rows = np.full(best_scores.shape, len(ids))
    for group in (
        np.flatnonzero(query_pivots == pivot_id) for pivot_id in np.unique(query_pivots)
    ):
        order = np.argsort(-upper_bounds[group].mean(axis=0))
        remaining_bounds = np.maximum.accumulate(
            upper_bounds[group][:, order[::-1]], axis=1
        )[:, ::-1]
        for step, annulus in enumerate(order):
            if not (remaining_bounds[:, step] >= best_scores[group, -1]).any():
                break
            active = group[upper_bounds[group, annulus] >= best_scores[group, -1]]
            rows = np.arange(annulus_offsets[annulus], annulus_offsets[annulus + 1])
            scores = queries[active] @ vectors[rows].T
            if skip_own_id:
                scores[query_ids[active, None] == ids[rows]] = np.nan
            kth_scores = best_scores[active, -1:]
            wins_tie = tie_order[rows] < tie_order[best_rows[active, -1:]]
            improves_top_k = (
                (scores > kth_scores) | (scores == kth_scores) & wins_tie
            ).any(axis=1)
            active = active[improves_top_k]
            scores = np.hstack([best_scores[active], scores[improves_top_k]])
            candidate_rows = np.hstack(
                [best_rows[active], np.tile(rows, (len(active), 1))]
            )
            top_indices = np.lexsort((tie_order[candidate_rows], -scores))[:, :k]
            best_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
            best_rows[active] = np.take_along_axis(candidate_rows, top_indices, axis=1)

    is_match = best_rows < len(ids)
    query_indices = np.nonzero(is_match)[0]
    matches = {
        "query_id": query_ids[query_indices],
        "vec_id": ids[best_rows[is_match]],
        "score": best_scores[is_match],
    }
    return pa.table({"query": block["query"].take(query_indices), **matches})


def _score_upper_bound[T: (Column, np.ndarray)](
    norm: T,
    distance: T,
    inner_radius: T,
    outer_radius: T,
    max_norm: T,
    maximum: Callable[[T, T], T],
) -> T:
    """Return an upper bound on an annulus's scores for a query at `distance` from its pivot. Accepts columns or arrays."""
    tolerance = (norm + distance + max_norm) * _BOUND_TOLERANCE
    gap = (
        maximum(maximum(inner_radius - distance, distance - outer_radius), tolerance)
        - tolerance
    )
    gap_bound = (norm * norm + max_norm * max_norm - gap * gap) / 2
    return -maximum(-gap_bound, -norm * max_norm) + tolerance * (norm + max_norm)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query"], [F.desc("score"), F.asc("vec_id")], k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < np.inf)
    )
    return vectors.filter(F.isnotnull("id") & is_finite)


def _assign_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's `norm`, its `distances` to all pivots, and its nearest `pivot` with the `distance` to it."""

    @F.arrow_udf("norm double, distances array<double>, pivot int, distance double")
    def find_nearest_pivot(column: pa.Array) -> pa.Array:
        points = _to_matrix(column, pivots.shape[1])
        distances = _pairwise_distances(points, pivots)
        results = {
            "norm": np.linalg.norm(points, axis=1),
            "distances": pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * len(pivots), distances.ravel()
            ),
            "pivot": distances.argmin(axis=1).astype(np.int32),
            "distance": distances.min(axis=1),
        }
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    return vectors.withColumn("located", find_nearest_pivot("vector")).select(
        "id", "vector", "located.*"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded or truncated to the index dimension `dim`."""
    row, column = expand_counts(np.asarray(pc.list_value_length(vectors), np.int64))
    in_bounds = column < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[row[in_bounds], column[in_bounds]] = np.asarray(
        pc.list_flatten(vectors), np.float64
    )[in_bounds]
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return sample centroids from k-means++ initialization (Arthur and Vassilvitskii, 2007) and a few iterations."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    rng = np.random.default_rng(0)
    seed_indices = [0]
    min_squared_distances = np.full(len(points), np.inf)
    while len(seed_indices) < num_pivots:
        min_squared_distances = np.minimum(
            min_squared_distances,
            np.square(points - points[seed_indices[-1]]).sum(axis=1),
        )
        if not min_squared_distances.any():
            break
        seed_indices.append(
            np.argmax(min_squared_distances / rng.exponential(size=len(points)))
        )
    pivots = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _pairwise_distances(chunk, pivots).argmin(axis=1)
                for chunk in np.array_split(points, 16)
            ]
        )
        pivots = np.array(
            [
                points[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots
