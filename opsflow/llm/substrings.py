"""Substring deduplication across documents using De Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A node is a junction
if its occurrences differ in the preceding or following word. The graph does not branch between
junctions, so every document that enters such a path follows it to the end. As in Minkin et al.,
"TwoPaCo" (2017), paths are compacted by finding the junctions and splitting the texts at them,
which takes a fixed number of joins regardless of path length:

1. Each block of documents hash-partitions its distinct nodes (8 bytes each) into shards. This
   limits skew: a very common passage is shuffled once per block rather than once per document.
2. Each shard flags which of its nodes are repeated and which are junctions.
3. The flags are joined back to the blocks, which split texts into repeated, nonbranching paths.
4. A digest is computed from each path's actual words, and a join on the digest finds the first
   document that contains them. Node hash collisions therefore cannot cause false removals.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import flatten_lists, run_lengths, run_starts, splitmix64
from opsflow.llm.documents import (
    build_output_schema,
    select_keyed_texts,
    count_text_bytes,
    flatten_row_struct,
    join_findings,
)
from opsflow.llm.words import TokenizedTexts, compute_rolling_hashes, split_batches
from opsflow.operators.relational import skew_join, get_partition_count
from opsflow.scratch import Workspace

WINDOW_WORDS = 13
TEXT_BYTES_PER_BLOCK = 2 << 20
TEXT_BYTES_PER_SHARD = 16 << 20
HALF_HASH_BITS = np.uint64(32)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated spans from `text` and add `n_words` and `n_removed`, keeping every row.

    A word is removed if it is in a window of `window_words` words that also occurs in a document
    with a smaller `doc_id`. Its trailing whitespace is removed too; all other formatting is
    preserved. Words are split on ASCII whitespace and compared exactly.

    Repeats within a document, or between rows with the same id, are ignored. Documents with a null
    id are excluded from matching. A null text stays null and has a word count of 0.
    """
    spans = _find_verified_spans(docs, window_words)
    findings = spans.groupBy("doc").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    rows = join_findings(docs, findings).select(
        F.col("row").withField("text", F.col("row.text").isNotNull()).alias("row"),
        F.coalesce("row.text", F.lit("")).alias("text"),
        "starts",
        "ends",
    )
    schema = build_output_schema(
        rows, "row", "text string, n_words long, n_removed long"
    )
    return flatten_row_struct(
        rows.mapInArrow(_remove_spans, schema),
        text=F.when(F.col("row.text"), F.col("text")),
        n_words=F.col("n_words"),
        n_removed=F.col("n_removed"),
    )


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return the spans that `remove_repeated_spans` removes, one per nonbranching path.

    Words `start` to `end` (0-based, end exclusive) of `doc_id` first occur in `source_id` at word
    offset `source_start`. Spans that meet at a junction overlap on the junction's words.
    """
    return _find_verified_spans(docs, window_words).selectExpr(
        "doc.doc_id",
        "start",
        "end",
        "source.doc_id AS source_id",
        "source.start AS source_start",
    )


def _find_verified_spans(docs: DataFrame, window_words: int) -> DataFrame:
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    texts = select_keyed_texts(docs.filter("doc_id IS NOT NULL"))
    paths = Workspace(docs.sparkSession, "paths").store(
        _find_repeated_paths(texts, window_words - 1)
    )
    sources = paths.groupBy("digest").agg(
        F.expr("min(struct(doc.doc_id, start)) AS source")
    )
    return skew_join(paths, sources, ["digest"]).filter("doc.doc_id > source.doc_id")


def _find_repeated_paths(texts: DataFrame, node_words: int) -> DataFrame:
    """Return `doc`, `start`, `end` and `digest` per occurrence of a repeated nonbranching path."""
    total_bytes = count_text_bytes(texts)
    n_partitions = get_partition_count(texts)
    n_blocks = max(n_partitions, total_bytes // TEXT_BYTES_PER_BLOCK)
    n_shards = max(n_partitions, total_bytes // TEXT_BYTES_PER_SHARD)
    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "doc"])
    )
    nodes = blocks.groupBy("block").applyInArrow(
        lambda block: _partition_nodes(block, node_words, n_shards),
        "shard long, sender long, nodes binary",
    )
    node_flags = nodes.groupBy("shard").applyInArrow(
        _classify_nodes, "shard long, sender long, flags binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(node_flags.groupBy("sender"))
        .applyInArrow(
            lambda block, block_flags: _compact_paths(
                block, block_flags, node_words, n_shards
            ),
            build_output_schema(texts, "doc", "start long, end long, digest binary"),
        )
    )


class _BlockGraph:
    """The De Bruijn subgraph of one block of documents.

    `text`, `first_word` and `node` have one entry per node occurrence, in text order. The other
    arrays describe the distinct nodes sorted by hash, so they are independent of row order.
    `context` is a 32-bit hash of a node's adjacent words, or 0 if they vary within the block.
    """

    def __init__(self, block: pa.Table, node_words: int, n_shards: int):
        self.words = words = TokenizedTexts(block["text"])
        self.text, self.first_word = text_idx, first_word = words.windows(node_words)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        prev_hashes = word_hashes[first_word - 1] * (
            first_word > words.offsets[text_idx]
        )
        next_hashes = word_hashes[first_word + node_words] * (
            first_word + node_words < words.offsets[text_idx + 1]
        )
        hashes = splitmix64(compute_rolling_hashes(word_hashes, node_words)[first_word])
        contexts = np.maximum(
            splitmix64(splitmix64(hashes + prev_hashes) + next_hashes)
            >> HALF_HASH_BITS,
            np.uint64(1),
        )

        order = np.argsort(hashes)
        hashes, contexts = hashes[order], contexts[order]
        starts = run_starts(hashes)
        counts = run_lengths(starts, len(order))
        self.node = np.empty(len(order), np.int64)
        self.node[order] = np.repeat(np.arange(len(starts)), counts)
        self.hash = hashes[starts]
        self.repeated = counts > 1
        min_context = np.minimum.reduceat(contexts, starts)
        self.junction = min_context < np.maximum.reduceat(contexts, starts)
        self.context = min_context * ~self.junction
        shard = (
            ((self.hash >> HALF_HASH_BITS) * np.uint64(n_shards)) >> HALF_HASH_BITS
        ).astype(np.int64)
        self.shards = shard[run_starts(shard)]
        self.shard_bounds = list(pairwise([*run_starts(shard), len(shard)]))


def _partition_nodes(block: pa.Table, node_words: int, n_shards: int) -> pa.Table:
    """Build one message per shard, routing nodes by high hash bits and keying them by low bits."""
    graph = _BlockGraph(block, node_words, n_shards)
    nodes = (graph.hash << HALF_HASH_BITS) | graph.context
    messages = [nodes[start:end].tobytes() for start, end in graph.shard_bounds]
    return pa.table(
        {
            "shard": graph.shards,
            "sender": pa.repeat(block["block"][0], len(messages)),
            "nodes": pa.array(messages, pa.binary()),
        }
    )


def _classify_nodes(messages: pa.Table) -> pa.Table:
    """Return two flag bits per node: whether it is repeated, and whether its contexts differ."""
    node_arrays = [
        np.frombuffer(nodes, np.uint64) for nodes in messages["nodes"].to_pylist()
    ]
    nodes = np.concatenate(node_arrays)
    order = np.argsort(nodes)
    nodes = nodes[order]
    starts = run_starts(nodes >> HALF_HASH_BITS)
    counts = run_lengths(starts, len(nodes))
    repeated, junction = np.empty((2, len(nodes)), bool)
    repeated[order] = np.repeat(counts > 1, counts)
    junction[order] = np.repeat(nodes[starts] != nodes[starts + counts - 1], counts)
    flags = [
        np.packbits([repeated[start:end], junction[start:end]]).tobytes()
        for start, end in pairwise(np.cumsum([0, *map(len, node_arrays)]))
    ]
    return messages.drop_columns("nodes").append_column(
        "flags", pa.array(flags, pa.binary())
    )


def _compact_paths(
    block: pa.Table, block_flags: pa.Table, node_words: int, n_shards: int
) -> pa.Table:
    graph = _BlockGraph(block, node_words, n_shards)
    flags = block_flags.sort_by("shard")["flags"].to_pylist()
    for packed, (start, end) in zip(flags, graph.shard_bounds, strict=True):
        bits = np.unpackbits(
            np.frombuffer(packed, np.uint8), count=2 * (end - start)
        ).view(bool)
        graph.repeated[start:end] |= bits[: end - start]
        graph.junction[start:end] |= bits[end - start :]
    repeated = graph.repeated[graph.node]
    junction = graph.junction[graph.node]
    has_in_edge, has_out_edge = np.zeros((2, len(repeated)), bool)
    has_in_edge[1:] = has_out_edge[:-1] = (
        repeated[:-1] & repeated[1:] & (graph.text[:-1] == graph.text[1:])
    )
    is_path_start = has_out_edge & (junction | ~has_in_edge)
    is_path_end = has_in_edge & (junction | ~has_out_edge)

    words = graph.words
    text_idx = graph.text[is_path_start]
    start = graph.first_word[is_path_start]
    end = graph.first_word[is_path_end] + node_words
    spans = map(slice, words.starts[start].tolist(), words.ends[end - 1].tolist())
    digests = [
        sha256(b" ".join(words.data[span].split())).digest()[:16] for span in spans
    ]
    return pa.table(
        {
            "doc": block["doc"].take(text_idx),
            "start": start - words.offsets[text_idx],
            "end": end - words.offsets[text_idx],
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        (starts, n_spans), (ends, _) = flatten_lists(batch["starts"]), flatten_lists(
            batch["ends"]
        )
        word_offsets = np.repeat(words.offsets[:-1], n_spans)
        n_bins = len(words.starts) + 1
        start_counts = np.bincount(starts + word_offsets, minlength=n_bins)
        is_removed = (
            np.cumsum(start_counts - np.bincount(ends + word_offsets, minlength=n_bins))
            > 0
        )
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_removed = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(n_spans):
            word_slice = slice(*words.offsets[row : row + 2])
            byte_offsets = np.append(
                words.starts[word_slice] - words.text_starts[row], len(texts[row])
            )
            is_boundary = np.diff(is_removed[word_slice], prepend=False, append=False)
            retained_ranges = np.concatenate(
                ([0], byte_offsets[is_boundary], byte_offsets[-1:])
            ).reshape(-1, 2)
            texts[row] = b"".join(
                texts[row][start:end] for start, end in retained_ranges
            )
            n_removed[row] = is_removed[word_slice].sum()
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": pa.array(texts, batch["text"].type),
                "n_words": words.counts,
                "n_removed": n_removed,
            }
        )
