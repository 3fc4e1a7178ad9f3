"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.operators.rows import join_totals
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a `component` id to each `node` of an undirected graph, given edges with long columns `a` and `b`.

    In each iteration, tasks find local components within bounded chunks of their edges, much like a
    map-side combine. A node that appears in several chunks links their local roots, and those links form
    the next, smaller graph. Even a long chain needs only a logarithmic number of iterations, and the
    edges of a high-degree node can be spread over any number of tasks.
    """
    levels = []
    # Create a new DataFrame so that releasing it does not release the caller's table.
    edges = edges.select("a", "b")
    while True:
        local_components = materialize(
            _find_local_components(edges, edges_per_chunk, seed=len(levels))
        )
        release_materialized(edges)
        levels.append(
            materialize(
                local_components.groupBy("node").agg(F.min("root").alias("component"))
            )
        )
        cross_chunk_links = local_components.join(levels[-1], "node").filter(
            F.col("root") != F.col("component")
        )
        edges, metrics = materialize_with_metrics(
            cross_chunk_links.select(
                F.col("root").alias("a"), F.col("component").alias("b")
            ).distinct(),
            edges=F.count("*"),
        )
        release_materialized(local_components)
        if not metrics["edges"]:
            release_materialized(edges)
            break

    components = levels.pop()
    for level in reversed(levels):
        component_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        resolved = join_totals(level, component_mapping, ["component"], "left")
        components = resolved.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_local_components(
    edges: DataFrame, edges_per_chunk: int, seed: int
) -> DataFrame:
    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, endpoint_idx = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        # Choose roots in hash order; in id order, a chain of increasing ids would shrink by only one node per iteration.
        hashes = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        order = np.argsort(
            (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        )
        nodes, (a, b) = nodes[order], np.argsort(order)[endpoint_idx].reshape(2, -1)
        root = np.arange(len(nodes))
        while a.size:
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += len(chunk[-1])
                if num_edges >= edges_per_chunk:
                    yield find_roots(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield find_roots(chunk)

    # Emit each edge in both directions so that adjacent edges are co-located and every iteration makes progress.
    bidirectional_edges = edges.select("a", "b").union(edges.select("b", "a"))
    partitioned_edges = bidirectional_edges.hint("rebalance", "a").sortWithinPartitions(
        "a"
    )
    return partitioned_edges.mapInArrow(contract_partition, "node bigint, root bigint")
