"""Tests for SimHash clustering with covering LSH against a brute-force, all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest
from opsflow.llm.buckets import to_signed_long, assign_tiles
from opsflow.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from opsflow.scratch import Workspace
from tests.llm import corpus
from tests.support import assert_rows, table_rows

FINGERPRINTS_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming_distance(values):
    return corpus.brute_force_components(
        values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    )


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance({value for _, value in fingerprints})
    group_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        group_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, group_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= 32


def test_components_match_brute_force_for_dense_cluster_chain_and_singletons(spark):
    rng = Random(0)
    chain = [(1 << 3 * n) - 1 << 4 for n in range(21)]
    dense_cluster = [0xABCD_EF12_3456_0000 ^ rng.getrandbits(16) for _ in range(300)]
    values = {
        to_signed_long(v)
        for v in [*chain, *dense_cluster, *(rng.getrandbits(64) for _ in range(50)), 15]
    }
    fingerprints_df = corpus.make_frame(
        spark, FINGERPRINTS_SCHEMA, [(value,) for value in values] * 2
    )
    components = dict(
        find_fingerprint_components(fingerprints_df, 3, slice_size=2).collect()
    )
    assert {
        value: components.get(value, value) for value in values
    } == cluster_by_hamming_distance(values)


def test_hot_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    fingerprints_df = corpus.make_frame(
        spark, FINGERPRINTS_SCHEMA, [(n << 8,) for n in range(200)]
    )
    members_by_tile = {}
    for tile, value in assign_tiles(
        Workspace(spark, "test"), fingerprints_df, [0xFF], 16
    ).collect():
        members_by_tile.setdefault(tile, set()).add(value)
    assert max(map(len, members_by_tile.values())) < 64
    pairs = {
        pair
        for tile in members_by_tile.values()
        for pair in combinations(sorted(tile), 2)
    }
    assert len(pairs) == 200 * 199 // 2


def test_handles_edge_case_rows(spark):
    text = corpus.generate_text(1, 2000)
    rows = [
        (3, text),
        (2, text.upper()),
        (4, f"{text} more"),
        (None, text),
        *corpus.edge_case_rows(),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    expected = [
        (doc_id, to_signed_long(value), group_id)
        for doc_id, value, group_id in brute_force(rows)
    ]
    assert_rows(find_near_duplicate_groups(docs), expected)
    deduped_rows = drop_near_duplicates(docs).collect()
    corpus.assert_conflicting_columns_preserved(deduped_rows)
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        2,
        9000,
        9003,
        9004,
        9005,
        9010,
        9010,
    ]
