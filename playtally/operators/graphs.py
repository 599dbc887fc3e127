"""Iterative graph algorithms on edge tables, with checkpoints to keep the lineage short."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import tasks_for, estimate_memory_bytes
from playtally.storage.scratch import cached, materialize

# A node with more outgoing edges than this has them spread over several tasks.
EDGES_PER_SPLIT = 10_000
EDGES_PER_TASK = 100_000
STEPS_PER_CHECKPOINT = 5
# Id of the virtual node that holds the base score common to all nodes.
ALL_NODES_ID = -1


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_piece: int = EDGES_PER_SPLIT,
) -> DataFrame:
    """Compute weighted PageRank over ``source``, ``target``, ``weight`` edges.

    Initial scores are uniform, and a dangling node distributes its score across all nodes. Returns
    ``node``, ``score``, ``in_weight`` and ``out_weight``. The edges are shuffled once; only scores
    are shuffled afterwards.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    nodes = materialize(_assign_node_ids(edges, edges_per_piece))
    node_count, edge_count = nodes.selectExpr(
        "greatest(count(*), 1)", "nvl(sum(edges), 0)"
    ).first()
    num_splits = node_count // edges_per_piece + 1
    links = _build_transition_edges(edges, nodes, node_count, num_splits, damping)
    # Each task emits one partial sum per target node, so fewer, larger tasks shuffle less data.
    max_tasks = tasks_for(spark, estimate_memory_bytes(links, edge_count))
    links = links.repartition(
        min(edge_count // EDGES_PER_TASK + 1, max_tasks), "id", "piece"
    )
    scores = spark.range(ALL_NODES_ID, 0, numPartitions=1).withColumns(
        {"pieces": F.lit(num_splits), "score": F.lit(1 / node_count)}
    )
    with cached(links.sortWithinPartitions("id", "piece")) as cached_links:
        # Spark only knows the partitioning of cached data once the cache is populated.
        cached_links.count()
        for step in range(1, iterations + 1):
            scores = _propagate_scores(scores, cached_links)
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                scores = materialize(scores)
    base_score = scores.where(F.col("id") == ALL_NODES_ID).select("score").scalar()
    return nodes.join(scores, "id", "left").select(
        "node",
        (base_score + F.zeroifnull("score")).alias("score"),
        "in_weight",
        "out_weight",
    )


def _assign_node_ids(edges: DataFrame, edges_per_piece: int) -> DataFrame:
    """Return each node with its weights and a numeric ``id`` that is unstable until materialized."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, leaving, entering)"
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.coalesce(F.sum("entering"), F.lit(0)).alias("in_weight"),
            F.coalesce(F.sum("leaving"), F.lit(0)).alias("out_weight"),
            F.count("leaving").alias("edges"),
        )
        .withColumn("pieces", (F.col("edges") / edges_per_piece + 1).cast("int"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _choose_join_key(nodes: DataFrame) -> Callable[[str], Column]:
    """Return a function that builds the node join key.

    Uses a 64-bit hash, which is cheaper to shuffle, or the raw value if any hashes collide.
    """
    if not nodes.groupBy(F.xxhash64("node")).count().where("count > 1").isEmpty():
        return F.col
    return lambda name: F.when(F.isnotnull(name), F.xxhash64(name))


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, node_count: int, pieces: int, damping: float
) -> DataFrame:
    """Build edges with the ``share`` of its score that node ``id`` sends to ``to_id`` per step.

    ``piece`` is the edge's split of its source node. Score not sent to successors goes to the
    virtual node ``ALL_NODES_ID``, whose edges are the sum of all nodes' edges, divided into
    ``pieces`` splits. This avoids a global aggregation in each step.
    """
    join_key = _choose_join_key(nodes)
    keyed_nodes = nodes.withColumn("node", join_key("node"))
    node_lookups = {
        "source": keyed_nodes.selectExpr(
            "node AS source", "id", "pieces", "out_weight"
        ),
        "target": keyed_nodes.selectExpr(
            "node AS target", "id AS to_id", "pieces AS to_pieces"
        ),
    }
    edges = edges.withColumns(
        {endpoint: join_key(endpoint) for endpoint in node_lookups}
    )
    successor_links = join_dimensions(edges, node_lookups, "inner").selectExpr(
        "id",
        "pieces",
        "to_id",
        "to_pieces",
        f"{damping}D * weight / out_weight AS share",
    )
    teleport_links = nodes.selectExpr(
        "id",
        "pieces",
        f"{ALL_NODES_ID}L AS to_id",
        f"{pieces} AS to_pieces",
        f"if(edges > 0, 1 - {damping}D, 1) / {node_count} AS share",
    )
    node_links = successor_links.unionByName(teleport_links)
    virtual_links = node_links.groupBy("to_id", "to_pieces").agg(
        F.sum("share").alias("share")
    )
    links = node_links.unionByName(
        virtual_links.selectExpr("*", f"{ALL_NODES_ID}L AS id", f"{pieces} AS pieces")
    )
    return links.selectExpr(
        "id", "pmod(hash(to_id), pieces) AS piece", *virtual_links.columns
    )


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    replicated_scores = scores.selectExpr(
        "id", "explode(sequence(0, pieces - 1)) AS piece", "score"
    )
    return (
        links.join(replicated_scores.hint("merge"), ["id", "piece"])
        .groupBy(F.col("to_id").alias("id"), F.col("to_pieces").alias("pieces"))
        .agg(F.expr("sum(share * score) AS score"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``source``, ``target`` edges.

    Returns ``node`` and ``root``, the smallest node of its component, for all non-root nodes.
    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), so a long chain needs only logarithmically many steps.
    """
    directed_edges = edges.where("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    links = materialize(directed_edges.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = join_dimensions(links, {"root": min_neighbours})
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_dimensions(links, {"node": _find_min_neighbours(links)}, "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_stats = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("ends")
    )
    return node_stats.where("points AND ends > 1").isEmpty()
