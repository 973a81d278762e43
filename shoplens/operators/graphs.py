"""Iterative graph algorithms. State is checkpointed to shared storage, and joins on high-degree nodes are salted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.skew import SALT_COL, HotKeys, salted_lookup_join
from shoplens.storage import IterationCheckpointer, cached, materialize

_STEPS_PER_CHECKPOINT = 5
_BASE_ID = -1


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected ``edges`` (two ID columns).

    Returns ``node`` and ``root``, the minimum ID in its component, for every non-root node. Uses the
    alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which collapse long paths in a roughly logarithmic number of iterations.
    """
    source_col, target_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(source_col, target_col).alias("node"),
        F.least(source_col, target_col).alias("root"),
    )
    checkpointer = IterationCheckpointer()
    oriented_edges = checkpointer.advance(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        with cached(_large_star(oriented_edges)) as large_star_edges:
            oriented_edges = checkpointer.advance(_small_star(large_star_edges))
    return oriented_edges


def find_bipartite_core(
    edges: DataFrame,
    left_col: str,
    right_col: str,
    min_left_degree: int,
    min_right_degree: int,
) -> DataFrame:
    """Return the largest subset of the distinct ``edges`` in which every node meets its side's minimum degree."""
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges)
    previous_count, edge_count = 0, edges.count()
    sides = [
        (HotKeys.find(edges, [column], total=edge_count), min_degree)
        for column, min_degree in (
            (left_col, min_left_degree),
            (right_col, min_right_degree),
        )
    ]
    while edge_count not in (0, previous_count):
        remaining_edges = edges
        for hot_keys, min_degree in sides:
            low_degree_nodes = (
                edges.groupBy(*hot_keys.keys)
                .count()
                .where(F.col("count") < min_degree)
                .drop("count")
            )
            remaining_edges = hot_keys.join(remaining_edges, low_degree_nodes, "anti")
        edges = checkpointer.advance(remaining_edges)
        previous_count, edge_count = edge_count, edges.count()
    return edges


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank (``node``, ``score``) by running exactly ``iterations`` steps from uniform scores.

    ``edges`` has ``source``, ``target`` and ``share``; each source's shares sum to 1. A dangling node (one with no
    outgoing edges) distributes its score across all nodes.

    Each score is the sum of incoming edge contributions plus a base score common to all nodes. The base score is
    stored as a virtual node, so every iteration is a single join and sum.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "node"), "share"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            (1 - damping * F.max("is_source")).alias("leak"),
            (damping * F.sum(F.col("share") * (1 - F.col("is_source")))).alias(
                "intake"
            ),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    node_count, total_teleport_weight = nodes.agg(F.count("*"), F.sum("leak")).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    for endpoint in ("source", "target"):
        edges = salted_lookup_join(
            edges,
            nodes.select(
                F.col("node").alias(endpoint), F.col("id").alias(f"{endpoint}_id")
            ),
            [endpoint],
        )

    base_id = F.lit(_BASE_ID).cast("long")
    single_row = edges.sparkSession.range(0, 1, 1, 1)
    matrix = (
        edges.select("source_id", "target_id", damping * F.col("share"))
        .union(nodes.select(base_id, "id", "intake"))
        .union(nodes.select("id", base_id, F.col("leak") / node_count))
        .union(
            single_row.select(
                base_id, base_id, F.lit(total_teleport_weight / node_count)
            )
        )
        .toDF("source", "target", "weight")
    )
    initial_vector = single_row.select(
        base_id.alias("source"), F.lit(1 / node_count).alias("amount")
    )
    contributions = _run_power_iteration(
        materialize(matrix), initial_vector, iterations
    ).withColumnRenamed("source", "id")

    score = (
        F.coalesce("amount", F.lit(0.0))
        + contributions.where(F.col("id") == base_id).first()["amount"]
    )
    return nodes.join(contributions, "id", "left").select("node", score.alias("score"))


def _run_power_iteration(
    matrix: DataFrame, vector: DataFrame, iterations: int
) -> DataFrame:
    """Repeatedly multiply ``vector`` by ``matrix``. The matrix is partitioned once; only the vector is reshuffled."""
    hot_keys = HotKeys.find(matrix, ["source"])
    matrix = hot_keys.salted(matrix).repartition("source", SALT_COL).persist()
    checkpointer = IterationCheckpointer()
    try:
        for step in range(1, iterations + 1):
            joined = matrix.join(
                hot_keys.replicated(vector).hint("shuffle_hash"), ["source", SALT_COL]
            )
            vector = joined.groupBy(F.col("target").alias("source")).agg(
                F.sum(F.col("weight") * F.col("amount")).alias("amount")
            )
            if step == iterations or step % _STEPS_PER_CHECKPOINT == 0:
                vector = checkpointer.advance(vector)
    finally:
        matrix.unpersist()
    return vector


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(edges, _find_min_neighbours(edges), ["node"])
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.max("is_upper").alias("is_upper")
    )
    return degrees.where((F.col("links") > 1) & (F.col("is_upper") == 1)).isEmpty()
