"""Detect near-duplicate documents using SimHash and covering locality-sensitive hashing.

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from opsflow.llm.arrays import run_starts
from opsflow.llm.buckets import SLICE_SIZE, assign_tiles
from opsflow.llm.documents import (
    build_output_schema,
    select_keyed_texts,
    flatten_row_struct,
    join_findings,
)
from opsflow.operators.graphs import connected_components
from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and near-duplicate group as `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, with
    no false negatives. `component_id` is the group's smallest non-null id. Texts with no words,
    including nulls, have fingerprint 0 and are matched like any other.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, slice_size)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    labeled_df = skew_join(members_df, component_ids_df, ["component"])
    return labeled_df.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `find_near_duplicate_groups` group."""
    members_df = _assign_components(docs, shingle_words, max_distance, SLICE_SIZE)
    canonical_doc = F.expr("min_by(doc, struct(doc.doc_id IS NULL, doc)) AS doc")
    canonical_df = join_findings(
        docs,
        members_df.groupBy("component").agg(canonical_doc).select("doc"),
        "left_semi",
    )
    return flatten_row_struct(canonical_df.dropDuplicates(["doc"]))


def build_covering_masks(radius: int) -> list[int]:
    """Build bit masks such that any set of `radius` positions is excluded by at least one mask.

    Each position is assigned a non-zero vector over GF(2) with `radius + 1` dimensions. Each such
    vector v defines a mask of the positions not orthogonal to it. Since `radius` vectors cannot span
    the space, some v is orthogonal to all of them. A mask retains over half the bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_labels = np.resize(np.random.default_rng(0).permutation(vectors), 64).tolist()
    return [
        sum(
            ((label & vector).bit_count() % 2) << bit
            for bit, label in enumerate(bit_labels)
        )
        for vector in vectors
    ]


def find_fingerprint_components(
    fingerprints_df: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` within `max_distance` bits of another.

    Fingerprints are deduplicated first. Tasks then compare them within each tile but emit at most
    one edge per member, so a large cluster of near-duplicates never expands into all its pairs.
    """
    workspace = Workspace(fingerprints_df.sparkSession, "covering")
    distinct_df = workspace.store(fingerprints_df.select("fingerprint").distinct())
    edges_df = (
        assign_tiles(
            workspace, distinct_df, build_covering_masks(max_distance), slice_size
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "src long, dst long"
        )
    )
    components_df = connected_components(edges_df)
    workspace.release(distinct_df)
    return components_df.selectExpr("node AS fingerprint", "component")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_size: int
) -> DataFrame:
    texts_df = select_keyed_texts(docs)
    fingerprints_df = Workspace(docs.sparkSession, "simhash").store(
        texts_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words),
            build_output_schema(texts_df, "doc", "fingerprint long"),
        )
    )
    components_df = find_fingerprint_components(
        fingerprints_df, max_distance, slice_size
    )
    members_df = skew_join(fingerprints_df, components_df, ["fingerprint"], "left")
    return members_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash as a bitwise majority vote over the shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    tile_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tile_ids = np.concatenate((tile_ids, batch["tile"].to_numpy()))
        fingerprints = np.concatenate((fingerprints, batch["fingerprint"].to_numpy()))
        last_start = run_starts(tile_ids)[-1]
        yield _build_spanning_edges(
            tile_ids[:last_start], fingerprints[:last_start], max_distance
        )
        tile_ids = tile_ids[last_start:]
        fingerprints = fingerprints[last_start:]
    yield _build_spanning_edges(tile_ids, fingerprints, max_distance)


def _build_spanning_edges(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build an edge from each fingerprint to the smallest in its component within these tiles."""
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(values))
    rows = np.arange(len(tile_ids))
    for offset in range(1, len(tile_ids)):
        rows = rows[rows + offset < len(tile_ids)]
        rows = rows[tile_ids[rows] == tile_ids[rows + offset]]
        if not len(rows):
            break
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_sets(
            roots, node_ids[matched_rows], node_ids[matched_rows + offset]
        )
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch(
        {"src": values[is_non_root], "dst": values[roots[is_non_root]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of `left` and `right` nodes using union-find and return every node's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
