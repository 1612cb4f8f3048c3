"""Approximate nearest neighbour search by inner product, on a graph built and queried with joins.

The graph is built with NN-descent (Dong et al., "Efficient K-Nearest Neighbor Graph Construction
for Generic Similarity Measures", 2011), which assumes that a neighbour's neighbour is likely to be
a neighbour. Queries use greedy beam search, advancing one hop per join.

NN-descent processes nodes in blocks. Each block fetches every vector it needs once, in packed
batches, so even a hub that every node points to costs only one record per block. Search scores far
more vectors than it keeps, so it sends candidate ids to the shards that hold the vectors and gets
back only the top results. Nothing is broadcast.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from opsflow.llm.arrays import (
    flatten_lists,
    to_list_array,
    positions_within_lists,
    run_lengths,
    run_starts,
)
from opsflow.llm.parcels import PACKET_SCHEMA, pack_records, unpack_records
from opsflow.operators.ordering import number_rows
from opsflow.operators.relational import skew_join, get_partition_count
from opsflow.scratch import Workspace

DEGREE = 48
N_RANDOM_NEIGHBOURS = 12
MIN_UPDATE_SHARE = 0.2
BEAM_PER_DOUBLING = 12
N_ENTRY_POINTS = 8
COMPONENTS_PER_BLOCK = 1 << 26
FETCHES_PER_BLOCK = 1 << 20
PAIRS_PER_STEP = 1 << 18
MAX_PENDING_PAIRS = 1 << 19
EARLY_PASSES = 2
VALUES_PER_SHARD = 1 << 23
MIN_CANDIDATES_PER_GROUP = 1 << 21
MAX_CANDIDATES_PER_GROUP = 1 << 25
NO_NODE = np.uint32(0xFFFFFFFF)
CANDIDATE_DTYPE = np.dtype(
    [("node", np.uint32), ("neighbour", np.uint32), ("score", float)]
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour graph over distinct vectors.

    `nodes` has one `node` per distinct `vector`, with its adjacency list in `links`. `members` maps
    each `vec_id` to its `node`. Node ids start at 0, and each node has at most `dimension`
    components and `max_links` links.
    """

    nodes: DataFrame
    members: DataFrame
    n_nodes: int
    dimension: int
    max_links: int


def build_graph(
    vectors: DataFrame, degree: int = DEGREE, min_update_share: float = MIN_UPDATE_SHARE
) -> NeighbourGraph:
    """Build a nearest neighbour graph from `vectors`, which has `vec_id` and `embedding`.

    Each node keeps its top `degree` neighbours, and NN-descent stops once a pass updates no more
    than `min_update_share` of them. Identical vectors share a node, so duplicates cannot dominate
    the neighbour lists.

    Rows are skipped if their id is null, or their vector is null, empty, all zeros, or has a null
    or non-finite component. Shorter vectors are treated as zero-padded. Rows with the same id are
    deduplicated, keeping the lexicographically smallest vector.
    """
    workspace = Workspace(vectors.sparkSession, "neighbours")
    valid_vectors = workspace.store(_select_valid_vectors(vectors))
    distinct_vectors = valid_vectors.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id")
    )
    node_vectors = workspace.store(
        number_rows(distinct_vectors, [], ["vec_id"], "n").selectExpr(
            "n - 1 AS node", "vector"
        )
    )
    n_nodes, dimension = node_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    members = workspace.store(
        skew_join(valid_vectors, node_vectors, ["vector"]).select("vec_id", "node")
    )

    # Add each node's successor to its random neighbours so that the initial graph is connected.
    successor = F.array(F.pmod(F.col("node") + 1, F.lit(max(1, n_nodes))))
    initial_neighbours = F.array_union(
        successor, _sample_nodes("node", N_RANDOM_NEIGHBOURS, n_nodes)
    )
    links = _links(
        node_vectors.withColumn("neighbours", initial_neighbours), degree, salt=0
    )
    knn_lists = node_vectors.selectExpr(
        "*",
        "cast(array() AS array<long>) AS neighbours",
        "cast(array() AS array<double>) AS scores",
    )
    max_links = 2 * degree + 1
    n_fetches = n_nodes * max_links
    n_blocks = _choose_block_count(valid_vectors, n_fetches, n_nodes, dimension)
    workspace.release(valid_vectors)
    prev_df, n_passes = node_vectors, 0
    while True:
        link_batches = [links := workspace.store(links)]
        if n_passes < EARLY_PASSES and n_fetches > FETCHES_PER_BLOCK:
            # Early neighbour lists are poor, so process a fifth of the neighbourhoods first to
            # raise the score thresholds for the rest.
            link_batches = [
                links.where(f"pmod(hash(node), 5) {op} 0") for op in ("=", ">")
            ]
        for batch in link_batches:
            knn_lists = workspace.store(
                _run_nn_descent_pass(knn_lists, batch, degree, dimension, n_blocks)
            )
            workspace.release(prev_df)
            prev_df = knn_lists
        workspace.release(links)
        n_passes += 1
        links = _links(knn_lists, degree, salt=n_passes)
        if (
            knn_lists.agg(F.sum("n_new")).first()[0] or 0
        ) <= min_update_share * degree * n_nodes:
            break
    nodes = workspace.store(knn_lists.select("node", "vector").join(links, "node"))
    workspace.release(knn_lists)
    return NeighbourGraph(nodes, members, n_nodes, dimension, max_links)


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam_width: int | None = None
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`. `queries` has `vec_id` and
    `embedding`, and is validated as in `build_graph`. The row with the query's own id is excluded.
    Scores are exact inner products in double precision, with ties broken by the smaller id.

    Each search starts from the query's own node, if it has one, and a few random nodes. It keeps
    the top `beam_width` nodes, expands the newly added ones, and stops after the first hop that
    changes neither its results nor the top quarter of the beam. The default beam width scales with
    the logarithm or the square root of the graph size, whichever gives the wider beam.
    """
    workspace = Workspace(queries.sparkSession, "search")
    entry_points = F.array_append(
        _sample_nodes("vec_id", N_ENTRY_POINTS, graph.n_nodes), F.col("node")
    )
    searches = workspace.store(
        _select_valid_vectors(queries)
        .where(F.lit(graph.n_nodes > 0))
        .join(graph.members, "vec_id", "left")
        .select(
            F.col("vec_id").alias("query_id"),
            "vector",
            F.expr("cast(array() AS array<long>) AS beam"),
            F.expr("cast(array() AS array<double>) AS scores"),
            F.array_compact(entry_points).alias("frontier"),
        )
    )
    # Fetch one extra result, since the query's own row may be among them.
    n_results = k + 1
    default_width = max(
        BEAM_PER_DOUBLING * graph.n_nodes.bit_length(), isqrt(graph.n_nodes) // 2
    )
    width = max(n_results, beam_width or default_width)
    convergence_k = max(n_results, width // 4)
    while n_frontier := searches.agg(F.sum(F.size("frontier"))).first()[0]:
        prev_searches = searches
        searches = workspace.store(
            _expand_frontiers(graph, searches, convergence_k, width, n_frontier)
        )
        workspace.release(prev_searches)

    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members = graph.members.withColumn("place", member_rank).where(
        F.col("place") <= n_results
    )
    beam_nodes = searches.selectExpr(
        "query_id", "inline(arrays_zip(beam, scores)) AS (node, score)"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        skew_join(beam_nodes, top_members, ["node"])
        .where("vec_id != query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _sample_nodes(key: str, count: int, n_nodes: int) -> Column:
    return F.expr(
        f"transform(sequence(1, {count}), i -> pmod(xxhash64({key}, i), {max(1, n_nodes)}))"
    )


def _choose_block_count(
    rows: DataFrame, n_fetches: int, n_nodes: int, dimension: int
) -> int:
    """Choose enough blocks to use all cores and bound the work and distinct vectors per block."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(2 * cores, n_fetches // FETCHES_PER_BLOCK + 1)
    if n_nodes * dimension <= COMPONENTS_PER_BLOCK:
        return n_blocks
    return max(n_blocks, n_fetches * dimension // COMPONENTS_PER_BLOCK + 1)


def _links(knn_lists: DataFrame, degree: int, salt: int) -> DataFrame:
    """Build each node's `links` from itself, its neighbours and up to `degree` reverse neighbours.

    Reverse neighbours are resampled for each `salt`. Spark also applies the limit before the
    shuffle, so a hub's many reverse neighbours never all end up in one task.
    """
    reverse_edges = knn_lists.selectExpr(
        "explode(neighbours) AS node", "node AS follower"
    )
    sample_window = Window.partitionBy("node").orderBy(
        F.hash("node", "follower", F.lit(salt)), "follower"
    )
    reverse_neighbours = (
        reverse_edges.withColumn("place", F.row_number().over(sample_window))
        .where(F.col("place") <= degree)
        .groupBy("node")
        .agg(F.collect_list("follower").alias("followers"))
    )
    links_expr = (
        "array_distinct(concat(array(node), neighbours, coalesce(followers, array())))"
    )
    return knn_lists.join(reverse_neighbours, "node", "left").selectExpr(
        "node", f"{links_expr} AS links"
    )


def _grouped(rows: DataFrame, n_groups: int, **key: Column) -> GroupedData:
    """Group by a derived column, repartitioning so that few expensive groups share a task."""
    n_partitions = min(2 * n_groups, max(n_groups, get_partition_count(rows)))
    return rows.withColumns(key).repartition(n_partitions, *key).groupBy(*key)


def _run_nn_descent_pass(
    knn_lists: DataFrame, links: DataFrame, degree: int, dimension: int, n_blocks: int
) -> DataFrame:
    """Score all pairs within each node's links and merge the best into the neighbour lists."""
    vector_type = dict(knn_lists.dtypes)["vector"]
    element_dtype = np.float32 if vector_type == "array<float>" else float
    record_dtype = np.dtype(
        [("node", np.uint32), ("bar", float), ("vector", element_dtype, (dimension,))]
    )

    def group_by_block(rows: DataFrame, key: str) -> GroupedData:
        # The two sides of a cogroup must not share column references, so re-alias the columns.
        return _grouped(rows.toDF(*rows.columns), n_blocks, block=F.col(key) % n_blocks)

    requests = group_by_block(links, "node").applyInArrow(
        lambda neighbourhoods: _build_vector_requests(neighbourhoods, n_blocks),
        PACKET_SCHEMA,
    )
    threshold_expr = f"coalesce(get(scores, {degree - 1}), double('-Infinity')) AS bar"
    fetched_vectors = (
        group_by_block(requests, "address")
        .cogroup(
            group_by_block(
                knn_lists.selectExpr("node", "vector", threshold_expr), "node"
            )
        )
        .applyInArrow(
            lambda requests, block: _lookup_vectors(requests, block, record_dtype),
            PACKET_SCHEMA,
        )
    )
    candidates = (
        group_by_block(links, "node")
        .cogroup(group_by_block(fetched_vectors, "address"))
        .applyInArrow(
            lambda neighbourhoods, packets: _local_join(
                neighbourhoods, unpack_records(packets, record_dtype), degree, n_blocks
            ),
            PACKET_SCHEMA,
        )
    )
    return (
        group_by_block(
            knn_lists.select("node", "vector", "neighbours", "scores"), "node"
        )
        .cogroup(group_by_block(candidates, "address"))
        .applyInArrow(
            lambda block, packets: _merge_neighbour_candidates(
                block, unpack_records(packets, CANDIDATE_DTYPE), degree
            ),
            f"node long, vector {vector_type}, neighbours array<long>, scores array<double>, "
            "n_new long",
        )
    )


def _expand_frontiers(
    graph: NeighbourGraph,
    searches: DataFrame,
    convergence_k: int,
    beam_width: int,
    n_frontier: int,
) -> DataFrame:
    """Advance all active searches by one hop, expanding a total of `n_frontier` nodes.

    Each node belongs to shard `node % n_shards`, at local index `node // n_shards`. Larger
    workloads use more, smaller shards, so nodes are never replicated. Each search is routed only to
    the shards it needs: first to fetch links, then to score its new candidates.
    """
    dimension = graph.dimension
    cores = searches.sparkSession.sparkContext.defaultParallelism
    n_candidates = n_frontier * graph.max_links
    shards_for_size = graph.n_nodes * max(dimension, graph.max_links) / VALUES_PER_SHARD
    shards_for_work = n_candidates / MAX_CANDIDATES_PER_GROUP
    shards_for_cores = min(cores, n_candidates / MIN_CANDIDATES_PER_GROUP)
    n_shards = min(
        graph.n_nodes, ceil(max(shards_for_size, shards_for_work, shards_for_cores))
    )
    active = searches.where("size(frontier) > 0")
    dtypes = dict(searches.dtypes)
    query_id_ddl = f"query_id {dtypes['query_id']}"

    def group_by_shard(rows: DataFrame) -> GroupedData:
        return _grouped(rows, n_shards, shard=F.col("shard"))

    def shard_graph(column: str) -> GroupedData:
        return group_by_shard(
            graph.nodes.selectExpr("node", column, f"node % {n_shards} AS shard")
        )

    def group_by_query_hash(rows: DataFrame) -> GroupedData:
        block = F.pmod(F.xxhash64("query_id"), F.lit(n_shards))
        return _grouped(rows.toDF(*rows.columns), n_shards, block=block)

    frontier_shards = f"array_distinct(transform(frontier, node -> node % {n_shards}))"
    link_requests = active.selectExpr(
        "*", f"explode({frontier_shards}) AS shard"
    ).selectExpr(
        "shard",
        "query_id",
        f"filter(frontier, node -> node % {n_shards} = shard) AS nodes",
    )
    neighbours = (
        group_by_shard(link_requests)
        .cogroup(shard_graph("links"))
        .applyInArrow(
            lambda requests, shard: _follow_links(requests, shard, n_shards),
            f"{query_id_ddl}, nodes binary",
        )
    )
    candidates = (
        group_by_query_hash(active)
        .cogroup(group_by_query_hash(neighbours))
        .applyInArrow(
            lambda active, neighbours: _partition_candidates(
                active, neighbours, beam_width, n_shards
            ),
            f"shard long, {query_id_ddl}, vector {dtypes['vector']}, bar double, places binary",
        )
    )
    scored = (
        group_by_shard(candidates)
        .cogroup(shard_graph("vector"))
        .applyInArrow(
            lambda requests, shard: _score_candidates(
                requests, shard, beam_width, dimension
            ),
            f"{query_id_ddl}, nodes array<long>, scores array<double>",
        )
    )
    updated = (
        group_by_query_hash(active)
        .cogroup(group_by_query_hash(scored))
        .applyInArrow(
            lambda active, scored: _update_beams(
                active, scored, convergence_k, beam_width
            ),
            searches.schema,
        )
    )
    return updated.unionByName(searches.where("size(frontier) = 0"))


def _pad_lists(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: float
) -> np.ndarray:
    """Convert ragged lists to a matrix, padding or truncating each row to `width`."""
    matrix = np.full((len(lengths), lengths.max(initial=width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _top_k_indices(
    owner: np.ndarray, neighbour: np.ndarray, score: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each owner's top `degree` distinct neighbours.

    The result is ordered by owner, then by descending score.
    """
    pair_key = owner * (neighbour.max(initial=0) + 1) + neighbour
    by_pair = np.argsort(pair_key)
    distinct = by_pair[run_starts(pair_key[by_pair])]
    by_score = distinct[np.argsort(-score[distinct])]
    ranked = by_score[
        np.argsort(owner[by_score] * len(by_score) + np.arange(len(by_score)))
    ]
    ranks = positions_within_lists(run_lengths(run_starts(owner[ranked]), len(ranked)))
    return ranked[ranks < degree]


def _build_vector_requests(neighbourhoods: pa.Table, n_blocks: int) -> pa.Table:
    """Build one request per distinct linked node, addressed to the block that holds its vector."""
    nodes = pd.unique(flatten_lists(neighbourhoods["links"])[0])
    requesters = np.full(len(nodes), neighbourhoods["block"][0].as_py())
    return pack_records(
        np.column_stack((nodes, requesters)).astype(np.uint32), nodes % n_blocks
    )


def _lookup_vectors(
    requests: pa.Table, block: pa.Table, record_dtype: np.dtype
) -> pa.Table:
    nodes, requesters = (
        unpack_records(requests, np.uint32).reshape(-1, 2).astype(np.int64).T
    )
    records = np.empty(len(block), record_dtype)
    records["node"], records["bar"] = block["node"].to_numpy(), block["bar"].to_numpy()
    records["vector"] = _pad_lists(
        *flatten_lists(block["vector"]), *record_dtype["vector"].shape, 0.0
    )
    return pack_records(
        records.take(pd.Index(block["node"].to_numpy()).get_indexer(nodes)), requesters
    )


def _local_join(
    neighbourhoods: pa.Table, records: np.ndarray, degree: int, n_blocks: int
) -> pa.Table:
    """Score all pairs within each neighbourhood and emit the top candidates for each node.

    A candidate must exceed the node's score threshold (`bar`).
    """
    nodes = records["node"].astype(np.int64)
    vectors = records["vector"]
    links, lengths = flatten_lists(neighbourhoods["links"])
    members = _pad_lists(pd.Index(nodes).get_indexer(links), lengths, lengths.max(), -1)
    # The padding index -1 maps to this infinite threshold, which no score can exceed.
    thresholds = np.append(records["bar"], np.inf)
    off_diagonal = ~np.eye(members.shape[1], dtype=bool)

    def pack_top_candidates(chunks: list[tuple]) -> pa.Table:
        owner, neighbour, score = (
            np.concatenate(column) for column in zip(*chunks, strict=True)
        )
        # Most nodes have no more than `degree` candidates here and need no ranking.
        over_limit = np.bincount(owner)[owner] > degree
        top_indices = _top_k_indices(
            owner[over_limit], neighbour[over_limit], score[over_limit], degree
        )
        selected = np.append(
            np.flatnonzero(~over_limit), np.flatnonzero(over_limit)[top_indices]
        )
        candidates = np.empty(len(selected), CANDIDATE_DTYPE)
        candidates["node"], candidates["neighbour"] = (
            nodes[owner[selected]],
            nodes[neighbour[selected]],
        )
        candidates["score"] = score[selected]
        return pack_records(candidates, candidates["node"] % n_blocks)

    packets, pending, n_pending = [], [], 0
    # Batch neighbourhoods of similar size to minimize padding in the matrix multiplication.
    by_size = np.argsort(lengths)
    batch_size = PAIRS_PER_STEP // off_diagonal.size + 1
    for start in range(0, len(members), batch_size):
        if n_pending > MAX_PENDING_PAIRS:
            packets.append(pack_top_candidates(pending))
            pending, n_pending = [], 0
        row_indices = by_size[start : start + batch_size]
        size = lengths[row_indices[-1]]
        batch = members[row_indices, :size]
        batch_vectors = vectors[batch].astype(float, copy=False)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        is_candidate = (
            (scores > thresholds[batch][:, :, None])
            & (batch >= 0)[:, None, :]
            & off_diagonal[:size, :size]
        )
        pairs = np.flatnonzero(is_candidate)
        owner, neighbour = pairs // size, pairs // size**2 * size + pairs % size
        pending.append((batch.take(owner), batch.take(neighbour), scores.take(pairs)))
        n_pending += len(pairs)
    return pa.concat_tables([*packets, pack_top_candidates(pending)])


def _merge_neighbour_candidates(
    knn_lists: pa.Table, candidates: np.ndarray, degree: int
) -> pa.Table:
    node_index = pd.Index(knn_lists["node"].to_numpy())
    old_neighbours, counts = flatten_lists(knn_lists["neighbours"])
    candidate_rows = node_index.get_indexer(candidates["node"].astype(np.int64))
    owner = np.concatenate(
        (np.repeat(np.arange(len(knn_lists)), counts), candidate_rows)
    )
    neighbour = np.concatenate((old_neighbours, candidates["neighbour"]))
    score = np.concatenate((flatten_lists(knn_lists["scores"])[0], candidates["score"]))
    top_indices = _top_k_indices(owner, neighbour, score, degree)
    pair_key = owner * (neighbour.max(initial=0) + 1) + neighbour
    new_indices = top_indices[
        ~pd.Index(pair_key[top_indices]).isin(pair_key[: len(old_neighbours)])
    ]
    counts = np.bincount(owner[top_indices], minlength=len(knn_lists))
    return pa.table(
        {
            "node": knn_lists["node"],
            "vector": knn_lists["vector"],
            "neighbours": to_list_array(neighbour[top_indices], counts),
            "scores": to_list_array(score[top_indices], counts),
            "n_new": np.bincount(owner[new_indices], minlength=len(knn_lists)),
        }
    )


def _group_lists_by_query(
    rows: pa.Table, column: str
) -> dict[object, list[np.ndarray]]:
    lists_by_query = {}
    for query_id, values in zip(
        rows["query_id"].to_pylist(), rows[column].to_numpy(), strict=True
    ):
        lists_by_query.setdefault(query_id, []).append(values)
    return lists_by_query


def _distinct(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=None)
    return nodes[run_starts(nodes)]


def _follow_links(requests: pa.Table, shard: pa.Table, n_shards: int) -> pa.Table:
    """Return the `nodes` linked from each query's frontier in this shard, packed as uint32."""
    links, lengths = flatten_lists(shard.sort_by("node")["links"])
    links = _pad_lists(links, lengths, lengths.max(), NO_NODE)
    packed_nodes = []
    for frontier in requests["nodes"].to_numpy():
        neighbours = _distinct(links[frontier // n_shards])
        packed_nodes.append(neighbours[neighbours != NO_NODE].tobytes())
    return pa.table(
        {"query_id": requests["query_id"], "nodes": pa.array(packed_nodes, pa.binary())}
    )


def _partition_candidates(
    searches: pa.Table, neighbours: pa.Table, beam_width: int, n_shards: int
) -> pa.Table:
    """Partition each query's `neighbours` by shard, excluding nodes already in its beam.

    Returns one row per query and shard, with the shard-local node indices in `places`.
    """
    nodes_by_query = _group_lists_by_query(neighbours, "nodes")
    row_indices, shards, packed_indices = [], [], []
    for row_idx, (query_id, beam) in enumerate(
        zip(searches["query_id"].to_pylist(), searches["beam"].to_numpy(), strict=True)
    ):
        candidates = _distinct(
            np.frombuffer(b"".join(nodes_by_query[query_id]), np.uint32)
        )
        pos = np.minimum(
            np.searchsorted(candidates, beam.astype(np.uint32)), len(candidates) - 1
        )
        local_idx, shard = np.divmod(
            np.delete(candidates, pos[candidates[pos] == beam]), np.uint32(n_shards)
        )
        # Downcast first, since NumPy sorts narrow integer types in linear time.
        order = np.argsort(shard.astype(np.min_scalar_type(n_shards)), kind="stable")
        local_idx, shard = local_idx[order], shard[order]
        for start, end in pairwise([*run_starts(shard), len(shard)]):
            row_indices.append(row_idx)
            shards.append(int(shard[start]))
            packed_indices.append(local_idx[start:end].tobytes())
    row_indices = np.array(row_indices, np.int64)
    return pa.table(
        {
            "shard": pa.array(shards, pa.int64()),
            "query_id": searches["query_id"].take(row_indices),
            "vector": searches["vector"].take(row_indices),
            "bar": _pad_lists(*flatten_lists(searches["scores"]), beam_width, -np.inf)[
                row_indices, -1
            ],
            "places": pa.array(packed_indices, pa.binary()),
        }
    )


def _score_candidates(
    requests: pa.Table, shard: pa.Table, beam_width: int, dimension: int
) -> pa.Table:
    """Score each query's candidates in this shard and return the top `beam_width`, including ties.

    Candidates below the query's score threshold (`bar`) are dropped.
    """
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    vectors = _pad_lists(*flatten_lists(shard["vector"]), dimension, 0.0)
    top_nodes, top_scores = [], []
    for query, packed_indices, threshold in zip(
        _pad_lists(*flatten_lists(requests["vector"]), dimension, 0.0),
        *(requests[name].to_numpy() for name in ("places", "bar")),
        strict=True,
    ):
        local_idx = np.frombuffer(packed_indices, np.uint32)
        scores = np.einsum("ij,j->i", vectors.take(local_idx, axis=0), query)
        if len(local_idx) > beam_width:
            threshold = max(
                threshold, -np.partition(-scores, beam_width - 1)[beam_width - 1]
            )
        keep_mask = ~(scores < threshold)
        top_nodes.append(nodes[local_idx[keep_mask]])
        top_scores.append(scores[keep_mask])
    return pa.table(
        {
            "query_id": requests["query_id"],
            "nodes": pa.array(top_nodes, pa.list_(pa.int64())),
            "scores": pa.array(top_scores, pa.list_(pa.float64())),
        }
    )


def _update_beams(
    searches: pa.Table, scored: pa.Table, convergence_k: int, beam_width: int
) -> pa.Table:
    """Merge the `scored` candidates into each query's beam, keeping the top `beam_width` nodes.

    Newly added nodes form the next frontier. A search stops if its top `convergence_k` nodes are
    unchanged.
    """
    new_nodes, new_scores = (
        _group_lists_by_query(scored, name) for name in ("nodes", "scores")
    )
    updated = {"beam": [], "scores": [], "frontier": []}
    for query_id, beam, scores in zip(
        searches["query_id"].to_pylist(),
        *(searches[name].to_numpy() for name in ("beam", "scores")),
        strict=True,
    ):
        candidates = np.concatenate((beam, *new_nodes.get(query_id, ())))
        scores = np.concatenate((scores, *new_scores.get(query_id, ())))
        top_indices = np.lexsort((candidates, -scores))[:beam_width]
        is_new = top_indices >= len(beam)
        updated["beam"].append(candidates[top_indices])
        updated["scores"].append(scores[top_indices])
        updated["frontier"].append(
            candidates[top_indices[is_new & is_new[:convergence_k].any()]]
        )
    columns = {
        name: pa.array(lists, searches[name].type) for name, lists in updated.items()
    }
    return pa.table(
        {"query_id": searches["query_id"], "vector": searches["vector"], **columns}
    )
