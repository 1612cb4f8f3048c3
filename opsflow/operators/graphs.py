"""Connected components and PageRank as iterative joins, truncating lineage via shared storage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace, materialize

EDGES_PER_SALT = 100_000
EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component` (the smallest member) and `component_size`.

    `edges` has the columns `src` and `dst`; direction, duplicates and self-loops are ignored.
    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Even a long chain converges in few
    iterations, and the number of edges never grows.
    """
    workspace = Workspace(edges.sparkSession, "components")
    current_edges = workspace.store(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        # Store as a table because a checkpoint's size estimate would multiply with every self-join.
        previous_edges = current_edges
        current_edges = workspace.store(_small_star(_large_star(current_edges)))
        workspace.release(previous_edges)
    members = current_edges.selectExpr("high AS node", "low AS component")
    sizes = members.groupBy("component").agg(F.expr("count(*) + 1 AS component_size"))
    roots = sizes.withColumn("node", F.col("component"))
    return skew_join(members, sizes, ["component"]).unionByName(roots)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute the in-degree `n_in` and PageRank `score` of every `node`.

    Each row of `edges` is one edge from `src` to `dst`. A dangling node's score is redistributed
    across all nodes. Edges are partitioned once, with salting for nodes of high out-degree, so
    each iteration shuffles only scores.
    """
    weighted_edges = materialize(
        edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, n_out, n_in)"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum("n_in").alias("n_in"),
            F.sum("n_out").alias("n_out"),
            F.expr("count_if(n_out > 0) AS n_targets"),
        )
        .withColumn("n_salts", F.ceil(F.col("n_targets") / links_per_salt))
    )
    graph_stats = nodes.selectExpr(
        "count(*)", "count_if(n_targets = 0)", "sum(n_targets)"
    )
    n_nodes, n_dangling, n_edges = graph_stats.first()
    if not n_nodes:
        return nodes.select("node", "n_in", F.lit(0.0).alias("score"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    salted_edges = (
        skew_join(weighted_edges.withColumnRenamed("src", "node"), nodes, ["node"])
        .selectExpr(
            "node", "pmod(hash(dst), n_salts) AS salt", "dst", "weight / n_out AS share"
        )
        .repartition(max(parallelism, n_edges // EDGES_PER_TASK), "node", "salt")
        .persist()
    )
    # A node's score is `base_score`, common to all nodes, plus its `received` edge contributions.
    state = nodes.selectExpr("node", "n_in", "n_salts", "0D AS received")
    base_score, dangling_received = 1 / n_nodes, 0.0
    try:
        for _ in range(iterations):
            dangling_mass = dangling_received + base_score * n_dangling
            state, dangling_received = _propagate_scores(
                state, salted_edges, base_score, damping
            )
            base_score = (1 - damping + damping * dangling_mass) / n_nodes
    finally:
        salted_edges.unpersist()
    return state.select("node", "n_in", (F.col("received") + base_score).alias("score"))


def _propagate_scores(
    state: DataFrame, edges: DataFrame, base_score: float, damping: float
) -> tuple[DataFrame, float]:
    """Propagate scores along edges; return the new state and the total received by dangling nodes."""
    source_scores = state.filter("n_salts > 0").select(
        "node",
        F.expr("explode(sequence(0L, n_salts - 1)) AS salt"),
        ((F.col("received") + base_score) * damping).alias("sent"),
    )
    contributions = edges.join(source_scores, ["node", "salt"]).selectExpr(
        "dst AS node", "sent * share AS received"
    )
    next_state = (
        state.withColumn("received", F.lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("n_in").alias("n_in"),
            F.max("n_salts").alias("n_salts"),
            F.sum("received").alias("received"),
        )
    )
    dangling_metrics = Observation()
    observed = next_state.observe(
        dangling_metrics, F.expr("sum(IF(n_salts = 0, received, 0D)) AS received")
    )
    return materialize(observed), dangling_metrics.get["received"]
