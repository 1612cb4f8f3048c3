"""Detect benchmark contamination in documents, even when passages are reordered or scattered.

Candidate pairs are generated by joining on shared seeds (short word n-grams). Each pair is then
tiled as in Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching"
(1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import splitmix64
from opsflow.llm.bloom import build_bloom_filter, may_contain
from opsflow.llm.documents import (
    build_output_schema,
    document_key,
    select_keyed_texts,
    flatten_row_struct,
    join_findings,
)
from opsflow.llm.words import TokenizedTexts, compute_rolling_hashes, split_batches
from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace

MIN_MATCH_WORDS = 5
MIN_COVERAGE = 0.5
COMMON_SEED_ITEMS = 50
INITIAL_SEARCH_LENGTH = 20
TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose item coverage is at least `min_coverage`.

    `benchmark` has `item_id` and `text` columns. `tiles` lists the non-overlapping matches of at
    least `min_match` words, longest first. Each has a zero-based `item_start` and `doc_start` and a
    `length`, all in words. `coverage` is the fraction of the item's words covered by tiles. Case
    and punctuation are ignored.

    Texts that are null or shorter than `min_match` words never match. Duplicate rows count once.
    """
    overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    return overlaps.select("doc.doc_id", "item.item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` matched and maximum `coverage`.

    Only pairs from `find_benchmark_overlaps` count, so a clean document has a coverage of 0.
    """
    overlap_stats = (
        _compute_overlaps(docs, benchmark, min_match, min_coverage)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), F.max("coverage").alias("coverage"))
    )
    flagged = skew_join(
        docs.select(document_key()), overlap_stats, ["doc"], "left"
    ).fillna(0)
    return flagged.selectExpr(
        "doc.doc_id", "n_items > 0 AS contaminated", "n_items", "coverage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_overlaps` finds no match."""
    overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    contaminated_keys = Workspace(docs.sparkSession, "contaminated").store(
        overlaps.select("doc").distinct()
    )
    return flatten_row_struct(join_findings(docs, contaminated_keys, "left_anti"))


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return (item start, doc start, length) tiles for two word hash sequences, longest first.

    Each pass processes the unmarked matches of at least the search length, then halves that length.
    If a match overlaps an existing tile, its unmarked segments are requeued when long enough.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(min_match, INITIAL_SEARCH_LENGTH)
    while True:
        queue = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while queue:
            neg_length, i, d = heapq.heappop(queue)
            length = -neg_length
            unmarked = item_unmarked[i : i + length] & doc_unmarked[d : d + length]
            if unmarked.all():
                item_unmarked[i : i + length] = doc_unmarked[d : d + length] = False
                tiles.append((i, d, length))
                continue
            boundaries = np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
            for start, end in boundaries.reshape(-1, 2).tolist():
                if end - start >= search_length:
                    heapq.heappush(queue, (start - end, i + start, d + start))
        if search_length == min_match:
            return tiles
        search_length = max(min_match, search_length // 2)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, doc start) for unmarked matches found by Karp-Rabin hashing."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in enumerate(
        compute_rolling_hashes(item, search_length).tolist()
    ):
        if item_unmarked[i]:
            starts_by_hash[window_hash].append(i)
    doc_hashes = compute_rolling_hashes(doc, search_length)
    for d in np.flatnonzero(
        np.isin(doc_hashes, np.fromiter(starts_by_hash, np.uint64))
    ).tolist():
        for i in starts_by_hash[int(doc_hashes[d])]:
            if (
                i
                and d
                and item[i - 1] == doc[d - 1]
                and item_unmarked[i - 1]
                and doc_unmarked[d - 1]
            ):
                continue
            n = min(len(item) - i, len(doc) - d)
            is_match = (
                (item[i : i + n] == doc[d : d + n])
                & item_unmarked[i : i + n]
                & doc_unmarked[d : d + n]
            )
            length = n if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield -length, i, d


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    workspace = Workspace(docs.sparkSession, "contamination")
    texts = select_keyed_texts(docs)
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "struct(item_id, xxhash64(text) AS text_hash) AS item", "text"
    )
    items = workspace.store(items.distinct())
    candidates = workspace.store(
        _find_candidate_pairs(workspace, texts, items, min_match, min_coverage)
    )
    candidate_docs = skew_join(texts, candidates, ["doc"])
    pairs = skew_join(
        candidate_docs, items.withColumnRenamed("text", "item_text"), ["item"]
    ).selectExpr("struct(doc, item) AS pair", "text", "item_text")
    extra_ddl = "coverage double, tiles array<struct<item_start long, doc_start long, length long>>"
    tiled_pairs = pairs.mapInArrow(
        partial(_tile_pairs, min_match=min_match),
        build_output_schema(pairs, "pair", extra_ddl),
    )
    return tiled_pairs.filter(F.col("coverage") >= min_coverage).select(
        "pair.*", "coverage", "tiles"
    )


def _find_candidate_pairs(
    workspace: Workspace,
    texts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Return the (`doc`, `item`) pairs whose shared seeds cover at least `min_coverage` of the item.

    Seed coverage is an upper bound on tile coverage. Seeds common to many items, such as a standard
    question prefix, would match nearly everything. They are excluded from the join and assumed to
    match, unless they alone would reach `min_coverage` for the item.
    """

    def count_covered_words(starts: Column) -> Column:
        spans = F.transform(
            F.collect_list(starts), lambda s: F.sequence(s, s + min_match - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    item_seeds = workspace.store(
        items.mapInArrow(
            partial(_emit_item_seeds, min_match=min_match),
            build_output_schema(items, "item", "n_words long, start long, key long"),
        )
    )
    common_flags = item_seeds.groupBy("key").agg(
        (F.count("*") > COMMON_SEED_ITEMS).alias("common")
    )
    seed_index = workspace.store(
        skew_join(item_seeds, common_flags, ["key"])
        .groupBy("item", "n_words")
        .agg(
            F.collect_list(F.struct("key", "start", "common")).alias("seeds"),
            count_covered_words(F.when(F.col("common"), F.col("start"))).alias(
                "n_common"
            ),
        )
        .withColumn(
            "n_assumed",
            F.expr(f"IF(n_common / n_words < {min_coverage}D, n_common, 0)"),
        )
        .select("item", "n_words", "n_assumed", F.inline("seeds"))
        .filter("NOT common OR n_assumed = 0")
    )
    workspace.release(item_seeds)
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(seed_index)
    )
    doc_seeds = texts.mapInArrow(
        partial(_emit_document_seeds, min_match=min_match, cells=bloom_filter),
        build_output_schema(texts, "doc", "key long"),
    )
    return (
        skew_join(doc_seeds, seed_index, ["key"])
        .groupBy("doc", "item", "n_words", "n_assumed")
        .agg(count_covered_words(F.col("start")).alias("n_spanned"))
        .filter(F.expr("(n_spanned + n_assumed) / n_words") >= min_coverage)
        .select("doc", "item")
    )


def _compute_seeds(
    words: TokenizedTexts, min_match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset within the row and unsigned hash of each `min_match`-word seed."""
    row, flat_start = words.windows(min_match)
    return (
        row,
        flat_start - words.offsets[row],
        splitmix64(compute_rolling_hashes(words.hashes(), min_match)[flat_start]),
    )


def _emit_item_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], folded=True)
        row, start, key = _compute_seeds(words, min_match)
        columns = batch["item"].take(row), words.counts[row], start, key.view(np.int64)
        yield pa.record_batch(list(columns), names=["item", "n_words", "start", "key"])


def _emit_document_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int, cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row, _, key = _compute_seeds(
            TokenizedTexts(batch["text"], folded=True), min_match
        )
        is_candidate = may_contain(cells.value, key)
        row, key = np.unique(
            [row[is_candidate], key[is_candidate].view(np.int64)], axis=1
        )
        yield pa.record_batch({"doc": batch["doc"].take(row), "key": key})


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts(texts, folded=True)
        return np.split(words.hashes(), words.offsets[1:-1])

    for batch in split_batches(batches):
        tiles, coverage = [], []
        for item, doc in zip(
            hash_words(batch["item_text"]), hash_words(batch["text"]), strict=True
        ):
            tiles.append(greedy_string_tiling(item, doc, min_match))
            coverage.append(sum(length for _, _, length in tiles[-1]) / len(item))
        yield pa.record_batch(
            {
                "pair": batch["pair"],
                "coverage": coverage,
                "tiles": pa.array(tiles, pa.list_(TILE_TYPE)),
            }
        )
