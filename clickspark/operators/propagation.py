"""Iterative algorithms that propagate values along the links of a directed graph."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

STEPS_PER_CHECKPOINT = 10
MAX_LINKS_PER_SHARD = 1_000_000

_MIN_LINKS_PER_TASK = 20_000
_MAX_BROADCAST_HUBS = 100_000

_LOOP_SETTINGS = {
    # Links are partitioned once up front. Re-planning or broadcasting at each step would undo that partitioning.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Generate identical code for every step so that it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
}


class PropagationGraph:
    """A graph partitioned for iterative propagation with one shuffle per step. Use it as a context manager.

    `links` has `source`, `target` and `weight`. `nodes` has `node`, its initial `value` and a per-node
    constant `own`. Each node gets a null-weight self-loop that carries this constant and keeps the node
    in the result without an outer join. Nodes with a very high out-degree are split into shards.
    Nodes are assigned numeric IDs first to avoid shuffling URLs at each step.
    """

    def __init__(
        self,
        links: DataFrame,
        nodes: DataFrame,
        max_links_per_shard: int = MAX_LINKS_PER_SHARD,
    ):
        self._caller = links.sparkSession
        # Use a separate session so the loop's settings do not affect the caller's other queries.
        spark = self._caller.newSession()
        self._nodes = materialize(
            nodes.withColumn("number", F.monotonically_increasing_id())
        )
        for endpoint in ("source", "target"):
            node_ids = self._nodes.select(F.col("node").alias(endpoint), "number")
            links = (
                links.join(node_ids, endpoint)
                .drop(endpoint)
                .withColumnRenamed("number", endpoint)
            )
        self_loops = self._nodes.select(
            F.col("number").alias("source"),
            F.col("number").alias("target"),
            "own",
            "value",
        )
        all_links, counts = materialize_with_metrics(
            links.select("source", "target", "weight").unionByName(
                self_loops, allowMissingColumns=True
            ),
            read_in=spark,
            links=F.count("*"),
            nodes=F.count_if(is_self_loop()),
        )
        self.node_count = counts["nodes"]
        default_partitions = int(self._caller.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            min(default_partitions, 2 + counts["links"] // _MIN_LINKS_PER_TASK),
            counts["links"] // MAX_LINKS_PER_SHARD,
        )
        for key, value in {
            **_LOOP_SETTINGS,
            "spark.sql.shuffle.partitions": num_partitions,
        }.items():
            spark.conf.set(key, value)

        self._stored_links = all_links
        self._stored_values = []
        self._keys = ["source"]
        if counts["links"] > max_links_per_shard:
            all_links = _shard_hubs(all_links, max_links_per_shard)
        if "shard" in all_links.columns:
            self._keys.append("shard")
        self._values = all_links.filter(is_self_loop()).select(
            "source", "value", *self._if_sharded("shards")
        )
        self._links = (
            all_links.drop("value")
            .repartition(num_partitions, *self._keys)
            .sortWithinPartitions(self._keys)
        )

    def __enter__(self) -> PropagationGraph:
        self._links.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()
        release_materialized(self._stored_links, *self._stored_values)

    def step(self, new_value: Column, only: Column | None = None) -> None:
        """Lazily add one step. `new_value` aggregates a node's incoming links, each with its source's `value`."""
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        messages = self._links.join(
            self._values.select("source", "value", *self._if_sharded(shard)), self._keys
        )
        self._values = (
            (messages if only is None else messages.filter(only | is_self_loop()))
            .groupBy(F.col("target").alias("source"))
            .agg(
                new_value.alias("value"),
                F.max(F.when(is_self_loop(), F.col("value"))).alias("previous"),
                *self._if_sharded(
                    F.max(F.when(is_self_loop(), F.col("shards"))).alias("shards")
                ),
            )
        )

    def checkpoint(self, **metric_exprs: Column) -> dict[str, Any]:
        """Materialize the pending steps and return metrics aggregated over the nodes' `value` and `previous`."""
        self._values, metrics = materialize_with_metrics(
            self._values, nodes=F.count("*"), **metric_exprs
        )
        release_materialized(*self._stored_values)
        self._stored_values = [self._values]
        return metrics

    def result(self) -> DataFrame:
        """Run any pending steps and return each `node` with its final `value`."""
        values = materialize(
            self._values.select(F.col("source").alias("number"), "value"),
            read_in=self._caller,
        )
        return (
            self._nodes.select("number", "node").join(values, "number").drop("number")
        )

    def _if_sharded(self, column: Column | str) -> list[Column | str]:
        return [column] if "shard" in self._keys else []


def is_self_loop() -> Column:
    """Return a predicate that matches the null-weight self-loop added for each node."""
    return F.isnull("weight")


def _shard_hubs(links: DataFrame, max_links_per_shard: int) -> DataFrame:
    """Add a per-source `shards` count and a per-link `shard` if any source exceeds `max_links_per_shard`."""
    shard_counts = links.groupBy("source").agg(
        F.ceil(F.count("*") / max_links_per_shard).alias("shards")
    )
    hubs, metrics = materialize_with_metrics(
        shard_counts.filter(F.col("shards") > 1), hubs=F.count("*")
    )
    if not metrics["hubs"]:
        return links
    sharded = links.join(
        F.broadcast(hubs) if metrics["hubs"] <= _MAX_BROADCAST_HUBS else hubs,
        "source",
        "left",
    )
    return sharded.fillna({"shards": 1}).withColumn(
        "shard", F.pmod(F.xxhash64("target"), "shards")
    )


def propagate_linear(links: DataFrame, nodes: DataFrame, num_steps: int) -> DataFrame:
    """Iteratively set each node's value to its `own` constant plus the weighted sum of its sources' values."""
    new_value = F.sum(F.coalesce(F.col("weight") * F.col("value"), "own"))
    with PropagationGraph(links, nodes) as graph:
        for step_index in range(num_steps):
            if step_index and step_index % STEPS_PER_CHECKPOINT == 0:
                graph.checkpoint()
            graph.step(new_value)
        return graph.result()


def compute_pagerank(
    links: DataFrame,
    damping: float,
    tolerance: float,
    max_links_per_shard: int = MAX_LINKS_PER_SHARD,
) -> DataFrame:
    """Compute PageRank (Page et al., 1999) as `node` and `value`. Link weights must sum to 1 per source.

    The teleport term is the same for every node and only scales the converged values. It is therefore
    adjusted only at checkpoints, which avoids a global sum at each step. Iteration stops when no
    value's relative change exceeds `tolerance`.
    """
    endpoints = links.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    link_contribution = damping * F.coalesce(
        F.sum(F.col("weight") * F.col("value")), F.lit(0.0)
    )
    delta = F.col("value") - F.col("previous")
    teleport = 1 - damping
    nodes = endpoints.withColumns({"own": F.lit(0.0), "value": F.lit(1.0)})
    with PropagationGraph(links, nodes, max_links_per_shard) as graph:
        while True:
            new_value = link_contribution + teleport
            for _ in range(STEPS_PER_CHECKPOINT):
                graph.step(new_value)
            metrics = graph.checkpoint(
                total=F.sum("value"),
                drift=F.avg(delta),
                worst=F.max(F.abs(delta / F.col("value"))),
            )
            if not graph.node_count or metrics["worst"] <= tolerance:
                return graph.result().withColumn(
                    "value", F.col("value") / metrics["total"]
                )
            teleport -= metrics["drift"]


def shortest_path_lengths(
    links: DataFrame, nodes: DataFrame, start_node: str
) -> DataFrame:
    """Return the minimum hop count from `start_node` to each `node` as `value`, or null if unreachable."""
    initial_nodes = nodes.withColumns(
        {"own": F.lit(0), "value": F.when(F.col("node") == start_node, 0)}
    )
    min_distance = F.min(F.col("value") + F.coalesce("weight", "own"))
    with PropagationGraph(links.withColumn("weight", F.lit(1)), initial_nodes) as graph:
        max_depth = frontier_depth = 0
        while max_depth == frontier_depth:
            for _ in range(STEPS_PER_CHECKPOINT):
                graph.step(min_distance, only=F.col("value") == frontier_depth)
                frontier_depth += 1
            max_depth = graph.checkpoint(farthest=F.max("value"))["farthest"]
        return graph.result()
