"""Compare connected components and PageRank against pure-Python reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from opsflow.operators.graphs import connected_components, page_rank
from opsflow.plans import comments
from opsflow.plans.statements import build_statement
from tests.support import assert_rows, sql_rows


def brute_force_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def assert_page_rank(df, edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_degree[n]) / len(nodes)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    actual = df.collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (node, in_degree[node]) for node in nodes
    )
    assert {node: score for node, _, score in actual} == pytest.approx(scores, rel=1e-9)


def get_reply_edges(data_dir):
    posts_sql = build_statement("comment_posts")
    edges_sql = f"SELECT user_name, answered_user FROM ({posts_sql}) WHERE user_name != answered_user"
    return sql_rows(data_dir, edges_sql)


def test_connected_components_with_chains_hubs_and_cycles(spark, as_if_large):
    edges = [
        *pairwise(range(100)),
        *pairwise(Random(0).sample(range(100, 200), 100)),
        *((350, leaf) for leaf in range(300, 400)),
        *[(500, 501), (501, 500), (502, 502)] * 3,
    ]
    result_df = connected_components(spark.createDataFrame(edges, ["src", "dst"]))
    assert_rows(
        result_df.select("node", "component", "component_size"),
        brute_force_components(edges),
    )


def test_page_rank_with_salted_hub_and_dangling_nodes(spark, as_if_large):
    edges = [
        *((0, leaf) for leaf in range(1, 30)),
        (1, 0),
        (1, 0),
        (1, 2),
        (40, 1),
        (50, 51),
    ]
    result_df = page_rank(
        spark.createDataFrame(edges, ["src", "dst"]), 4, links_per_salt=5
    )
    assert_page_rank(result_df, edges, 4)


def test_commenter_groups(spark, data_dir):
    assert_rows(
        comments.commenter_groups(spark, data_dir),
        brute_force_components(get_reply_edges(data_dir)),
    )


def test_commenter_influence(spark, data_dir):
    assert_page_rank(
        comments.commenter_influence(spark, data_dir), get_reply_edges(data_dir), 20
    )
