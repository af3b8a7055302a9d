"""Connected components and PageRank as iterative joins, with checkpoints in shared scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.joins import HotKeys, lookup_join, salted_join
from starmart.runtime import materialize, get_shuffle_task_count

CHECKPOINT_INTERVAL = 6
# A hash table of this many scores takes a few dozen megabytes per task.
MAX_HASH_JOIN_SCORES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` in ``edges`` to its ``root``, the lowest node in its component. Roots are omitted.

    ``edges`` has two columns of nodes. The alternating large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), shorten paths geometrically and never increase the edge count.
    """
    src_col, dst_col = edges.columns
    edges = edges.filter(F.col(src_col) != F.col(dst_col))
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ).distinct()
    edges = materialize(edges, "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), like=edges), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's lowest neighbor, if it has a lower one."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, "low", "high", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges, min_neighbors, "high", "low", like=like)
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has a single edge, which leads to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from weighted ``edges`` (source, target, weight).

    The random walk follows an edge with probability ``damping`` and otherwise, or at a dangling node, teleports to
    any node. Iteration stops when the L1 change in scores is within ``tolerance``. Scores sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(nodes, edges, damping), "moves")
    node_rows = transitions.filter(F.col("jump").isNotNull())
    # Any initialization converges to the same scores, but one proportional to weighted out-degree starts close.
    node_weight = F.coalesce("outgoing", F.lit(0)) + 1
    num_nodes, mean_teleport_prob, total_weight = node_rows.agg(
        F.count("*"), F.avg("jump"), F.sum(node_weight)
    ).first()
    scores = node_rows.select(
        F.col("source").alias("node"),
        (node_weight / (total_weight or 1)).alias("score"),
    )

    salt_counts = HotKeys(transitions, "source").salts("source")
    # Each iteration leaves the scores partitioned by node. A shuffle hash join avoids sorting the edges every time.
    join_hint = (
        "shuffle_hash"
        if num_nodes
        <= MAX_HASH_JOIN_SCORES * get_shuffle_task_count(nodes.sparkSession)
        else "merge"
    )
    teleport_mass = mean_teleport_prob
    residual = float("inf")
    while num_nodes and residual > tolerance:
        # The teleport mass is held constant between checkpoints, which does not change the fixed point.
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(
                scores.hint(join_hint),
                transitions,
                salt_counts,
                teleport_mass / num_nodes,
            )
        scores = materialize(scores, "scores")
        score_sum, teleport_sum, l1_delta = scores.agg(
            F.sum("score"),
            F.sum(F.col("score") * F.col("jump")),
            F.sum(F.abs(F.col("score") - F.col("previous"))),
        ).first()
        scores = scores.select("node", (F.col("score") / score_sum).alias("score"))
        teleport_mass = teleport_sum / score_sum
        residual = l1_delta + abs(score_sum - 1)
    return scores


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's transition probability (``chance``), plus one self-loop per node.

    The self-loop keeps the node in every iteration and holds its teleport probability (``jump``).
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_prob = F.col("weight") / F.col("outgoing") * damping
    transitions = lookup_join(edges, out_weights, "source", "target").select(
        "source", "target", edge_prob.alias("chance")
    )
    teleport_prob = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    ).join(out_weights, "source", "left")
    return union_all(
        [
            transitions,
            self_loops.withColumns({"chance": F.lit(0.0), "jump": teleport_prob}),
        ]
    )


def _propagate_scores(
    scores: DataFrame,
    transitions: DataFrame,
    salt_counts: dict[int, int],
    teleport_per_node: float,
) -> DataFrame:
    source_scores = scores.select(F.col("node").alias("source"), "score")
    return (
        salted_join(transitions, source_scores, "source", "target", salt_counts)
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.sum(F.col("score") * F.col("chance")) + teleport_per_node).alias(
                "score"
            ),
            F.max(F.when(F.col("jump").isNotNull(), F.col("score"))).alias("previous"),
            F.max("jump").alias("jump"),
        )
    )
