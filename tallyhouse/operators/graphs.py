"""Connected components and PageRank for undirected graphs, implemented as iterative joins and aggregations.

Edges are rows of ``a`` and ``b``. A high-degree node's edges never have to fit in one task. Results are written
to a scratch table every iteration, or every few, which truncates the lineage and survives executor loss.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.scratch import materialize

EDGES_PER_PARTITION = 20_000

_STEPS_PER_CHECK = 8
_MAX_CHECKS = 100


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions: unchanged, and with ``a`` and ``b`` swapped."""
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(directions),
        *[name for name in edges.columns if name not in ("a", "b")],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by an arbitrary member node.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. Rehashing
    each time shrinks even a long chain by a constant factor, so the number of iterations is logarithmic and each
    runs on a smaller graph (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(symmetrize_edges(edges.select("a", "b")))
    merges = []
    while not edges.isEmpty():
        hashed = [
            F.struct(
                F.xxhash64(side, F.lit(len(merges))).alias("hash"),
                F.col(side).alias("node"),
            )
            for side in "ab"
        ]
        mapping = materialize(
            edges.groupBy(F.col("a").alias("node")).agg(
                F.min(F.least(*hashed))["node"].alias("into")
            )
        )
        materialized_edges = edges
        for side in "ab":
            edges = salted_lookup(
                edges,
                mapping.toDF(side, "into"),
                [side],
                "inner",
                sample=materialized_edges,
            )
            edges = edges.drop(side).withColumnRenamed("into", side)
        edges = materialize(edges.filter(F.col("a") != F.col("b")).distinct())
        merges.append(mapping)

    components = edges.toDF("node", "component").limit(0)
    for mapping in reversed(merges):
        components = lookup(
            mapping, components.toDF("into", "component"), ["into"]
        ).select("node", F.coalesce("component", "into").alias("component"))
    return materialize(components)


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` to within a relative ``tolerance``. Scores sum to 1.

    ``edges`` must list every edge in both directions, with a ``weight``. Optional ``cliques`` has rows of ``clique``,
    ``node`` and the clique's ``size``; each clique adds a weight of 1 between all its members, at linear cost.

    Edges are shuffled and sorted once, with high-degree nodes salted across partitions. After that, only scores
    are shuffled.
    """
    edges = edges.withColumnRenamed("a", "node")
    weights = edges.select("node", "weight")
    if cliques is not None:
        weights = weights.union(cliques.selectExpr("node", "size - 1"))
    num_salts = F.ceil(F.count("*") / edges_per_part)
    nodes = materialize(
        weights.groupBy("node").agg(
            F.sum("weight").alias("strength"), num_salts.alias("parts")
        )
    )

    # A zero-weight self-loop carries each node's state through the same join and aggregation as its edges.
    self_loops = nodes.selectExpr("node", "node AS b", "0 AS weight", "true AS is_own")
    edge_dfs = [edges.select("node", "b", "weight"), self_loops]
    receivers, target_cols = None, ["b"]
    if cliques is not None:
        # Each member sends its contribution to the clique and receives the clique's total minus that contribution.
        edge_dfs.append(cliques.selectExpr("node", "clique", "1 AS weight"))
        edge_dfs.append(
            cliques.groupBy("node")
            .count()
            .selectExpr("node", "node AS b", "-count AS weight")
        )
        receivers = _union_all(
            [nodes.selectExpr("node AS b", "node"), cliques.select("clique", "node")]
        )
        target_cols.append("clique")
    salted_edges = salted_lookup(_union_all(edge_dfs), nodes.drop("strength"), ["node"])
    salted_edges = salted_edges.withColumn(
        "part", F.pmod(F.xxhash64(*target_cols), "parts")
    ).drop("parts")
    salted_edges = (
        salted_edges.repartition("node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )
    try:
        return _iterate_until_converged(
            nodes, salted_edges, receivers, damping, tolerance
        )
    finally:
        salted_edges.unpersist()


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _iterate_until_converged(
    nodes: DataFrame,
    edges: DataFrame,
    receivers: DataFrame | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run PageRank iterations until the error bound is below ``tolerance``.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies. It combines
    each iteration with the previous one, and needs under a third of the steps that plain power iteration can take.
    """
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    teleport = (1 - damping) / node_count
    stationary = F.col("strength") / total_strength
    previous = F.col("previous")
    next_score = teleport + damping * F.col("mass")
    # A residual of at most e * (teleport + (1 - damping) * stationary) at every node puts each score within
    # e * (score + stationary) of its limit. This bounds every node's relative error, not just the total.
    residual = F.abs(next_score - previous) / (teleport + (1 - damping) * stationary)
    error_bound = F.max(residual) * (
        1 + F.max(stationary / F.greatest(next_score, F.lit(teleport)))
    )

    initial_score = teleport + damping * stationary
    scores = nodes.withColumns({"score": initial_score, "previous": initial_score})
    weights = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKS):
        for weight in islice(weights, _STEPS_PER_CHECK):
            updates = {
                "score": previous + weight * (next_score - previous),
                "previous": F.col("score"),
            }
            scores = _walk(scores.drop("mass"), edges, receivers).withColumns(updates)
        scores = materialize(scores)
        if scores.agg(error_bound).first()[0] < tolerance:
            return scores.select("node", next_score.alias("score"))
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _walk(
    scores: DataFrame, edges: DataFrame, receivers: DataFrame | None
) -> DataFrame:
    """Propagate every ``score`` one step along the edges and add each node's incoming total as ``mass``.

    The scores are read only once, so the query plan grows linearly with the number of chained steps.
    """
    state_cols = [name for name in scores.columns if name != "node"]
    agg_exprs = [
        F.sum("mass").alias("mass"),
        *[F.max(name).alias(name) for name in state_cols],
    ]
    salted_scores = scores.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    ).hint("merge")
    target_cols = ["b"] if receivers is None else ["b", "clique"]
    contributions = edges.join(salted_scores, ["node", "part"], "left").selectExpr(
        *target_cols,
        "score / strength * weight AS mass",
        *[f"if(is_own, {name}, NULL) AS {name}" for name in state_cols],
    )
    incoming = contributions.groupBy(target_cols).agg(*agg_exprs)
    if receivers is None:
        return incoming.withColumnRenamed("b", "node")
    return (
        lookup(receivers, incoming.hint("merge"), target_cols)
        .groupBy("node")
        .agg(*agg_exprs)
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
