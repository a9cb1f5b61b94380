"""Chain resolution, connected components and PageRank on edge lists.

Each pass is materialised to the shared checkpoint directory, so losing an executor recomputes at most one pass.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.operators.graph_tasks import link_in_parts, link_to_smallest
from firmline.operators.skew import (
    build_hot_key_predicate,
    lookup_join,
    salted_join,
    get_shuffle_partitions,
)
from firmline.sources.scratch import materialise

# Target number of edges held in memory per task.
LINKS_PER_TASK = 2_000_000
# PageRank iterations between convergence checks, and passes between extrapolations.
_STEPS_PER_PASS = 8
_PASSES_PER_JUMP = 3


def resolve_chains(edges: DataFrame) -> DataFrame:
    """For each edge from `node` to `next`, return the chain's terminal node as `end` and the hop count as `steps`.

    Each node has at most one outgoing edge. Chains may merge but must be acyclic. Pointer jumping doubles the
    distance covered on each pass, so a chain of a million edges takes about twenty passes.
    """
    paths = edges.select(
        "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps")
    )
    paths = materialise(paths.withColumn("moving", F.lit(True)), "chains")
    for _ in range(paths.count().bit_length() + 1):
        successors = paths.select(
            F.col("node").alias("end"),
            F.struct("end", "steps", "moving").alias("onward"),
        )
        extended = lookup_join(
            paths.filter("moving"), successors, ["end"], "left"
        ).select(
            "node",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
            F.coalesce("onward.moving", F.lit(False)).alias("moving"),
        )
        paths = materialise(
            paths.filter(~F.col("moving")).unionByName(extended), "chains"
        )
        if paths.filter("moving").isEmpty():
            return paths.drop("moving")
    raise ValueError("the links form a loop")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges between `node` and `parent` are undirected. A node that is absent from the result is its own root.

    Each task merges the components within its partition, leaving one edge per node and task regardless of the
    node's degree. Edges are then shuffled by node, so that a node's parents are co-located and merged, and repointed
    to the grandparent (path halving). The algorithm converges when every node has a single parent that is a root.
    """
    edges = edges.select("node", "parent").dropna()
    schema = edges.schema.toNullable()
    # Input partitions can be any size, so process them in chunks. Later passes size their partitions to fit in memory.
    edges = edges.mapInArrow(partial(link_in_parts, most_links=LINKS_PER_TASK), schema)
    while True:
        edges = materialise(edges, "groups")
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("up"), F.count("*").alias("nb_parents")
        )
        grandparents = parents.select(F.col("node").alias("parent"), "up")
        next_edges = lookup_join(edges, grandparents, ["parent"], "left")
        unconverged = next_edges.filter(F.col("up").isNotNull()).select("node")
        if unconverged.unionByName(
            parents.filter(F.col("nb_parents") > 1).select("node")
        ).isEmpty():
            return edges.withColumnRenamed("parent", "root")
        next_edges = next_edges.select(
            "node", F.coalesce("up", "parent").alias("parent")
        )
        edges = _repartition_links(next_edges, "node", edges.count()).mapInArrow(
            link_to_smallest, schema
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over edges from `source` to `target` with a positive `weight`.

    Dangling nodes distribute their score uniformly across all nodes. That contribution only rescales the
    solution of `rank = 1 + damping * inflow`, which is solved iteratively and normalised to sum to 1. Each iteration
    is a join, salted for high-degree nodes, followed by an aggregation.
    """
    edges = materialise(
        edges.select("source", "target", F.col("weight").cast("double")), "rank"
    )
    max_iterations = math.ceil(math.log(tolerance * (1 - damping)) / math.log(damping))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = materialise(
        lookup_join(edges, out_weights, ["source"]).select("source", "target", share),
        "rank",
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    base_ranks = materialise(nodes.withColumn("rank", F.lit(1.0)), "rank")
    is_hot_key = build_hot_key_predicate(transitions, ["source"])
    ranks, residual = base_ranks, math.inf
    for pass_number in range(1, 2 * math.ceil(max_iterations / _STEPS_PER_PASS) + 1):
        prev_ranks = ranks.withColumnRenamed("rank", "earlier")
        prev_residual = residual
        for _ in range(_STEPS_PER_PASS):
            inflow = salted_join(
                transitions,
                ranks.withColumnRenamed("node", "source"),
                ["source"],
                is_hot_key,
            )
            inflow = inflow.select(
                F.col("target").alias("node"),
                (F.col("share") * F.col("rank")).alias("rank"),
            )
            ranks = (
                base_ranks.unionByName(inflow)
                .groupBy("node")
                .agg(F.sum("rank").alias("rank"))
            )
        ranks = materialise(ranks.join(prev_ranks, "node"), "rank")
        delta = F.col("rank") - F.col("earlier")
        residual, total = (
            ranks.agg(F.sum(F.abs(delta)).alias("change"), F.sum("rank").alias("total"))
            .fillna(0)
            .first()
        )
        if residual <= tolerance * total:
            break
        if pass_number % _PASSES_PER_JUMP == 0:
            # Deltas decay at a nearly constant ratio, so extrapolate by adding the rest of their geometric series.
            # Capping the ratio prevents such a pass from increasing the error.
            ratio = min(
                residual / prev_residual,
                damping**_STEPS_PER_PASS,
                (1 - damping**_STEPS_PER_PASS) / 2,
            )
            ranks = ranks.withColumn(
                "rank", F.col("rank") + delta * (ratio / (1 - ratio))
            )
        ranks = ranks.drop("earlier")
    return ranks.select("node", (F.col("rank") / total).alias("score"))


def _repartition_links(edges: DataFrame, key: str, edge_count: int) -> DataFrame:
    """Repartition by key, exceeding the session's default partition count if needed to fit the edges in memory."""
    n_partitions = math.ceil(edge_count / LINKS_PER_TASK)
    return (
        edges.repartition(key)
        if n_partitions <= get_shuffle_partitions(edges)
        else edges.repartition(n_partitions, key)
    )
