"""Test greedy string tiling against brute force, and the seed join against all-pairs tiling."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from opsflow.llm.contamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    greedy_string_tiling,
)
from tests.llm import corpus
from tests.support import assert_rows, table_rows

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def brute_force_tiles(item, doc, min_match):
    """Repeatedly mark the longest common run (earliest on ties) until none reaches `min_match`."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        run_lengths = {}
        for i in reversed(range(len(item))):
            for d in range(len(doc)):
                if item[i] is not None and item[i] == doc[d]:
                    run_lengths[i, d] = run_lengths.get((i + 1, d + 1), 0) + 1
        neg_length, i, d = min(
            ((-n, *start) for start, n in run_lengths.items()), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length] = doc[d : d - neg_length] = [None] * -neg_length
        tiles.append((i, d, -neg_length))


sequences = st.lists(st.integers(1, 2), max_size=60)


@given(sequences, sequences, st.integers(1, 6))
@settings(deadline=None)
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    doc = doc + item[25:] + item[:30]
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, doc, min_match)


def test_finds_all_overlaps_when_many_items_share_a_prefix(spark):
    random = Random(0)
    prefix = "which of the following is true of"
    items = [(n, f"{prefix} {corpus.generate_text(n, n % 20, 'q')}") for n in range(60)]
    rows = []
    for n in range(40):
        words = random.choice(items)[1].split()
        split_at = random.randrange(len(words))
        rows.append(
            (
                n,
                " ".join(
                    [
                        *words[split_at:],
                        corpus.generate_text(n, 5),
                        *words[random.randrange(4) : split_at],
                    ]
                ),
            )
        )
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, text in rows
        for item_id, item in items
        for tiles in [brute_force_tiles(item.split(), text.split(), 5)]
        if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5
    ]
    overlaps_df = find_benchmark_overlaps(
        corpus.make_documents(spark, rows),
        corpus.make_frame(spark, BENCHMARK_SCHEMA, items),
    )
    assert_rows(overlaps_df, expected)


def test_drops_reordered_benchmark_text_and_keeps_edge_case_rows(spark):
    a, b, c = (corpus.generate_text(part, 8, "q") for part in "abc")
    items = [(1, f"{a}. {b}? {c}")] * 2 + [
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "q " * 30),
    ]
    rows = [(1, f"{c.upper()}! x “{a}” y\n{b}"), (2, f"only {b}"), (3, "q " * 20_000)]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows + corpus.edge_case_rows())
    )
    benchmark_df = corpus.with_conflicting_columns(
        corpus.make_frame(spark, BENCHMARK_SCHEMA, items)
    )
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    corpus.assert_conflicting_columns_preserved(clean_rows)
    expected = [rows[1], *corpus.edge_case_rows()]
    assert sorted(repr((row.doc_id, row.text)) for row in clean_rows) == sorted(
        map(repr, expected)
    )
