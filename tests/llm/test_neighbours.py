"""Tests for graph-based approximate nearest neighbour search against exact search."""

import numpy as np
import pyarrow as pa
import pytest

from opsflow.llm import neighbours
from opsflow.llm.neighbours import build_graph, search
from tests.llm import corpus
from tests.support import assert_rows, table_rows

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def recall(results, vectors, queries, k):
    """Return recall@k against exact search, also asserting that scores and ranks are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for query_id, query in queries.items():
        scores = dict(zip(ids, matrix @ np.array(query, np.float32), strict=True))
        scores.pop(query_id, None)
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[r.vec_id] for r in top_k], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(sorted(scores, key=lambda n: -scores[n])[:k])
        )
    return hits / (k * len(queries))


def test_recall_for_unseen_queries_on_sparse_graph_of_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3040, 12)) * rng.uniform(0.7, 1.3, size=(3040, 1))
    vectors = dict(enumerate(points[:3000].tolist()))
    queries = dict(enumerate(points[3000:].tolist(), 5000))
    graph = build_graph(
        corpus.make_frame(spark, VECTORS_SCHEMA, vectors.items()), degree=12
    )
    results = search(
        graph,
        corpus.make_frame(spark, VECTORS_SCHEMA, queries.items()),
        10,
        beam_width=32,
    ).collect()
    assert (
        graph.members.count() == 3000 and recall(results, vectors, queries, 10) >= 0.9
    )


def test_small_blocks_and_shards_find_the_same_neighbours(spark, monkeypatch):
    points = np.random.default_rng(1).normal(size=(600, 6)).tolist()
    vectors = corpus.make_frame(spark, VECTORS_SCHEMA, enumerate(points))

    def build_and_search():
        graph = build_graph(vectors, degree=12)
        return sorted(
            search(graph, vectors.filter("vec_id < 30"), 5, beam_width=24).collect()
        )

    baseline = build_and_search()
    monkeypatch.setattr(neighbours, "FETCHES_PER_BLOCK", 5_000)
    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 5_000)
    monkeypatch.setattr(neighbours, "MAX_CANDIDATES_PER_GROUP", 3_000)
    assert build_and_search() == baseline
    assert (
        recall(baseline, dict(enumerate(points)), dict(enumerate(points[:30])), 5)
        >= 0.9
    )


def test_many_queries_do_not_replicate_graph_in_shuffle(spark, monkeypatch):
    points = dict(enumerate(np.random.default_rng(2).normal(size=(60, 4)).tolist()))
    vectors = corpus.make_frame(spark, VECTORS_SCHEMA, points.items())
    graph = build_graph(vectors)
    original_grouped = neighbours._grouped
    shuffle_row_counts = set()

    def grouped_spy(df, n_groups, **key):
        if "node" in df.columns:
            shuffle_row_counts.add(df.count())
        return original_grouped(df, n_groups, **key)

    monkeypatch.setattr(neighbours, "_grouped", grouped_spy)
    monkeypatch.setattr(neighbours, "MAX_CANDIDATES_PER_GROUP", 50_000)
    assert recall(search(graph, vectors, 5).collect(), points, points, 5) == 1
    assert shuffle_row_counts == {60}


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [9, 9]),
        *((n, [1, 0]) for n in range(10, 60)),
    ]
    rows += [(1, [1]), (2, [0, 1]), (2, [0, 1]), (2, [5, 5]), (3, [-1, 2, 3e38])]
    vectors = corpus.with_conflicting_columns(
        corpus.make_frame(spark, VECTORS_SCHEMA, rows)
    )
    graph = build_graph(vectors)
    result_df = search(graph, vectors.filter("vec_id IN (2, 11) OR vec_id >= 100"), 3)
    expected = {
        2: [(3, 2.0), (1, 0.0), (10, 0.0)],
        11: [(1, 1.0), (10, 1.0), (12, 1.0)],
    }
    assert_rows(
        result_df,
        [
            (q, rank, *hit)
            for q, hits in expected.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )
    assert search(graph, vectors.filter("vec_id = 1"), 500).count() == 52


def test_single_vector_has_no_neighbours(spark):
    vectors = corpus.make_frame(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert_rows(search(build_graph(vectors), vectors, 5), [])
