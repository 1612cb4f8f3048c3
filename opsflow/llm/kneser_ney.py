"""Train and apply interpolated modified Kneser-Ney language models using joins.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998):

    P(word | context) = (count - discount) / total + backoff(context) * P(word | shorter context)

An n-gram is a record of word ids: w0 is the predicted word, w1 the one before it, and so on. Counts
are sharded by w1, which is shared by a word's contexts at every order, so the full recursion can be
evaluated within one shard. Shards skewed by frequent words are sub-partitioned by w2, and the
shard's bigrams are replicated to every sub-partition.

Counting and scoring process the shards in multiple passes to limit the size of each shuffle.

Multiple models share one table, keyed by the long column `model`. Text is tokenized on ASCII
whitespace, preserving case and punctuation.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import lengths_to_offsets, positions_within_lists, splitmix64
from opsflow.llm.documents import build_output_schema
from opsflow.llm.parcels import (
    PACKET_SCHEMA,
    to_binary_array,
    pack_records,
    unpack_records,
)
from opsflow.llm.words import TokenizedTexts, split_batches
from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace

ORDER = 3
START, END = 0, 1
UNSEEN_VOCAB_SIZE = 1_000_000
MIN_SHARDS = 8
NGRAMS_PER_SHARD = 1 << 18
TEXT_BYTES_PER_GROUP = 8 << 20
WORD_BYTES = 4
WORDS_PER_PASS = 1 << 23
MAX_PASSES = 12
TEXTS_PER_BLOCK = 1 << 13
PACKETS_PER_STEP = 512
ROW_BITS = np.uint64(24)
KEY_SEED = np.uint64(0x5851F42D4C957F2D)
# The high 32 bits of `address` hold the shard; the low 32 hold replica * n_parts + sub-partition.
NGRAM_SCHEMA = f"{PACKET_SCHEMA}, model long, n long"
HISTOGRAM_SCHEMA = "model long, n long, count long, times long"
WEIGHT_SCHEMA = "text_no long, weight double"


@dataclass(frozen=True)
class LanguageModels:
    """Trained language models and their shard layout.

    Each record in `ngrams` holds `n` word ids and a count, or one word id and its probability.
    `constants` holds the `discounts` per `model` and `n`, and `floor`, the unigram probability of
    an unseen word. `n_parts` is the sub-partition count per shard. `release` deletes the tables.
    """

    order: int
    n_parts: np.ndarray
    ngrams: DataFrame
    constants: DataFrame
    release: Callable[[], None]


def train(texts: DataFrame, order: int = ORDER) -> LanguageModels:
    """Train one model per `model` value from the `text` column, which must not be null."""
    workspace = Workspace(texts.sparkSession, "language-model")
    words = workspace.store(_encode_word_ids(texts, "model", order))
    n_shards = max(
        MIN_SHARDS, (words.agg(F.sum("n_words")).first()[0] or 0) // NGRAMS_PER_SHARD
    )
    loads = _compute_shard_loads(words, n_shards)
    n_parts = loads // (2 * NGRAMS_PER_SHARD) + 1

    def aggregate_counts(df: DataFrame, partition_fn: Callable) -> DataFrame:
        ngrams = df.mapInArrow(partial(partition_fn, n_parts=n_parts), NGRAM_SCHEMA)
        return workspace.store(
            ngrams.groupBy("model", "address").applyInArrow(_merge_counts, NGRAM_SCHEMA)
        )

    count_tables = [
        aggregate_counts(words, partial(_partition_ngrams, order=order, shards=s))
        for s in _plan_passes(loads)
    ]
    workspace.release(words)
    lowest_order_counts = reduce(DataFrame.union, count_tables)
    for _ in range(order - 2):
        count_tables.append(
            lowest_order_counts := aggregate_counts(
                lowest_order_counts, _partition_continuations
            )
        )
    ngrams = reduce(DataFrame.union, count_tables)

    followers = aggregate_counts(
        lowest_order_counts, partial(_partition_followers, order=order)
    )
    unigram_histogram = followers.groupBy("model", "address").applyInArrow(
        _build_unigram_histogram, HISTOGRAM_SCHEMA
    )
    histogram = workspace.store(
        ngrams.mapInArrow(_build_count_histograms, HISTOGRAM_SCHEMA).union(
            unigram_histogram
        )
    )
    constants = workspace.store(_compute_model_constants(histogram))
    unigrams = workspace.store(
        skew_join(followers.drop("n"), constants.where("n = 1"), ["model"])
        .groupBy("model", "address")
        .applyInArrow(_partition_unigrams, NGRAM_SCHEMA)
    )
    workspace.release(followers, histogram)
    release = partial(workspace.release, *count_tables, unigrams, constants)
    return LanguageModels(order, n_parts, ngrams.union(unigrams), constants, release)


def score(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return a materialized table of `n_words`, `perplexity` and `repetition` per distinct `subject`.

    `texts` must have a non-null `text` column and a `subject` struct that identifies the text and
    its `model`. The end token is scored like any other word. Perplexity is null if the model does
    not exist. Repetition is the fraction of highest-order n-grams already seen in the same text.
    """
    spark = texts.sparkSession
    order = models.order
    n_parts = models.n_parts
    workspace = Workspace(spark, "perplexity")
    words = workspace.store(
        _encode_word_ids(texts, "subject", order).withColumns(
            {
                "model": F.col("subject.model"),
                "text_no": F.monotonically_increasing_id(),
            }
        )
    )
    loads = _compute_shard_loads(words, len(n_parts))
    # Replicate shards whose lookup volume is much larger than their training volume.
    n_replicas = loads * WORD_BYTES // (n_parts * TEXT_BYTES_PER_GROUP) + 1
    build_requests = partial(
        _partition_requests, order=order, n_parts=n_parts, n_replicas=n_replicas
    )
    partial_sums = []
    for shards in _plan_passes(loads):
        partial_weights = (
            words.select("model", "text_no", "n_words", "records")
            .mapInArrow(
                partial(build_requests, shards=shards), f"{PACKET_SCHEMA}, model long"
            )
            .groupBy("model", "address")
            .cogroup(
                _replicate_ngrams(models, shards, n_replicas).groupBy(
                    "model", "address"
                )
            )
            .applyInArrow(
                lambda requests, ngrams: _score_requests(requests, ngrams, order),
                PACKET_SCHEMA,
            )
        )
        blocks = partial_weights.groupBy("address")
        partial_sums.append(
            workspace.store(blocks.applyInArrow(_merge_weights, WEIGHT_SCHEMA))
        )
    totals = (
        reduce(DataFrame.union, partial_sums)
        .groupBy("text_no")
        .agg(F.sum("weight").alias("weight"))
    )
    floors = models.constants.where("n = 1").select("model", "floor")
    scores = workspace.store(
        skew_join(words.join(totals, "text_no", "left"), floors, ["model"], "left")
        .selectExpr(
            "subject",
            "n_words",
            "exp(-coalesce(weight, 0) / (n_words + 1)) / floor AS perplexity",
            "n_repeats / (n_words + 1) AS repetition",
        )
        .dropDuplicates(["subject"])
    )
    workspace.release(words, *partial_sums)
    return scores


def _encode_word_ids(texts: DataFrame, kept: str, order: int) -> DataFrame:
    """Encode each text as word ids, passing through the column named by `kept`.

    The output also has `n_words`, `n_repeats` and `records`, the ids from START through END.
    """
    schema = build_output_schema(
        texts, kept, "n_words long, n_repeats long, records binary"
    )
    return texts.mapInArrow(
        partial(_encode_word_batches, kept=kept, order=order), schema
    )


def _compute_shard_loads(words: DataFrame, n_shards: int) -> np.ndarray:
    """Count the tokens assigned to each shard."""

    def count_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loads = np.bincount(
                _get_shard_ids(unpack_records(batch, np.uint32), n_shards)
            )
            yield pa.record_batch({"shard": np.arange(len(loads)), "load": loads})

    counts = words.select("records").mapInArrow(count_by_shard, "shard long, load long")
    totals = counts.groupBy("shard").agg(F.sum("load").alias("load")).toArrow()
    loads = np.zeros(n_shards, np.int64)
    loads[totals["shard"].to_numpy()] = totals["load"].to_numpy()
    return loads


def _plan_passes(loads: np.ndarray) -> list[range]:
    """Split the shards into contiguous ranges of roughly equal load, one per pass."""
    n_passes = min(MAX_PASSES, loads.sum() // WORDS_PER_PASS + 1)
    split_points = np.searchsorted(
        np.cumsum(loads), loads.sum() * np.arange(1, n_passes) / n_passes
    )
    return [
        range(*bounds)
        for bounds in pairwise(sorted({0, *split_points.tolist(), len(loads)}))
    ]


def _estimate_discounts(histogram: DataFrame) -> DataFrame:
    """Estimate the `discounts` for counts of 1, 2 and 3+, per model and order `n`.

    Falls back to half the count when there is too little data for a valid estimate.
    """
    counts_of_counts = histogram.groupBy("model", "n").agg(
        *(F.expr(f"sum(IF(count = {k}, times, 0)) AS n{k}") for k in (1, 2, 3, 4))
    )
    estimates = {
        k: F.expr(
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        for k in (1, 2, 3)
    }
    discounts = [
        F.when((d > 0) & (d < k), d).otherwise(k / 2) for k, d in estimates.items()
    ]
    return counts_of_counts.select("model", "n", F.array(*discounts).alias("discounts"))


def _compute_model_constants(histogram: DataFrame) -> DataFrame:
    """Compute each model's discounts, `total` unigram count and probability `floor`.

    The floor is the discounted unigram probability mass, spread uniformly over all possible words.
    """
    discounts = _estimate_discounts(histogram)
    discounted_mass = (
        "sum(discounts[int(least(count, 3)) - 1] * times) / sum(count * times)"
    )
    floors = (
        skew_join(histogram.where("n = 1"), discounts, ["model", "n"])
        .groupBy("model")
        .agg(
            F.expr("sum(count * times) AS total"),
            F.expr(f"{discounted_mass} / (sum(times) + {UNSEEN_VOCAB_SIZE}) AS floor"),
        )
    )
    return discounts.join(floors, "model")


def _replicate_ngrams(
    models: LanguageModels, shards: range, n_replicas: np.ndarray
) -> DataFrame:
    """Replicate the n-grams in `shards`, with their constants, to every address that needs them."""
    layout = models.ngrams.sparkSession.createDataFrame(
        pa.table(
            {
                "shard": shards,
                "n_parts": models.n_parts[shards],
                "n_replicas": n_replicas[shards],
            }
        )
    )
    ngrams = (
        models.ngrams.where(
            F.col("address").between(shards.start << 32, (shards.stop << 32) - 1)
        )
        .withColumn("shard", F.shiftright("address", 32))
        .join(F.broadcast(layout), "shard")
    )
    last_address = "shiftleft(shard, 32) + n_parts * n_replicas - 1"
    addresses = F.expr(
        f"explode(sequence(address, {last_address}, IF(n > 2, n_parts, 1L)))"
    )
    return skew_join(ngrams, models.constants, ["model", "n"]).withColumn(
        "address", addresses
    )


def _get_shard_ids(ids: np.ndarray, n_shards: int) -> np.ndarray:
    return (ids * np.int64(n_shards)) >> 32


def _get_partition_keys(ngrams: np.ndarray, n_parts: np.ndarray) -> np.ndarray:
    shard = _get_shard_ids(ngrams[:, 1], len(n_parts))
    return (shard << 32) + (ngrams[:, 2] % n_parts[shard] if ngrams.shape[1] > 2 else 0)


def _keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row of the word id `columns` to an unsigned 64-bit key."""
    return reduce(lambda key, column: splitmix64(key + column), columns, KEY_SEED)


def _unpack_records(packets: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return unpack_records(packets, np.uint32).reshape(-1, width)


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Deduplicate `ngrams` and append a column of summed `counts` (occurrence counts by default)."""
    codes, unique_keys = pd.factorize(_keys(ngrams.T))
    row_indices = np.empty(len(unique_keys), np.int64)
    row_indices[codes] = np.arange(len(codes))
    sums = pa.array(np.bincount(codes, counts)).cast(pa.uint32())
    return np.column_stack((ngrams.take(row_indices, axis=0), sums))


def _group_batch_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    values = batch[column].to_numpy()
    for value in np.unique(values):
        yield int(value), batch.filter(values == value)


def _encode_word_batches(
    batches: Iterable[pa.RecordBatch], kept: str, order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        lengths = words.counts + 2
        row, position = np.repeat(
            np.arange(len(batch)), lengths
        ), positions_within_lists(lengths)
        ids = np.where(position == 0, START, END).astype(np.uint32)
        is_word = (position > 0) & (position < lengths[row] - 1)
        ids[is_word] = np.maximum(words.hashes() >> 32, END + 1)
        keys = _keys(
            np.where(position >= lag, np.roll(ids, lag), START) for lag in range(order)
        )
        sorted_keys = np.sort((keys << ROW_BITS) | row.view(np.uint64))
        repeat_rows = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]].view(
            np.int64
        ) % (1 << int(ROW_BITS))
        yield pa.record_batch(
            {
                kept: batch[kept],
                "n_words": words.counts,
                "n_repeats": np.bincount(repeat_rows, minlength=len(batch)),
                "records": to_binary_array(
                    ids, lengths_to_offsets(lengths)[:-1] * WORD_BYTES
                ),
            }
        )


def _extract_ngrams(
    texts: pa.RecordBatch, order: int, shards: range, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and n-grams for every w1 token that belongs to `shards`.

    Boundary tokens are included. When w1 is END, w0 is START.
    """
    ids = unpack_records(texts, np.uint32)
    offsets = lengths_to_offsets(texts["n_words"].to_numpy() + 2)
    low, high = (-((-shard << 32) // n_shards) for shard in (shards.start, shards.stop))
    positions = np.flatnonzero((ids >= low) & (ids <= high - 1))
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets)))
    token_indices = [
        np.maximum(positions + 1 - lag, offsets[row]) for lag in range(max(order, 2))
    ]
    return row, np.column_stack(
        [ids.take(column, mode="wrap") for column in token_indices]
    )


def _iter_ngram_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield `(model, n, records)` in small chunks from batches of counts in `NGRAM_SCHEMA`."""
    for batch in batches:
        for start in range(0, len(batch), PACKETS_PER_STEP):
            for model, model_packets in _group_batch_by(
                batch.slice(start, PACKETS_PER_STEP), "model"
            ):
                for n, order_packets in _group_batch_by(model_packets, "n"):
                    yield model, n, _unpack_records(order_packets, n + 1)


def _partition_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, shards: range, n_parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model, texts in _group_batch_by(batch, "model"):
            _, ngrams = _extract_ngrams(texts, order, shards, len(n_parts))
            yield from _pack_ngrams(
                _sum_ngram_counts(ngrams[ngrams[:, 0] != START]), model, n_parts
            )


def _partition_continuations(
    batches: Iterable[pa.RecordBatch], n_parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit continuation counts: the number of distinct words preceding each lower-order n-gram."""
    for model, n, records in _iter_ngram_records(batches):
        yield from _pack_ngrams(_sum_ngram_counts(records[:, : n - 1]), model, n_parts)


def _pack_ngrams(
    records: np.ndarray, model: int, n_parts: np.ndarray
) -> list[pa.RecordBatch]:
    ngrams = records[:, :-1]
    return pack_records(
        records, _get_partition_keys(ngrams, n_parts), model=model, n=ngrams.shape[1]
    ).to_batches()


def _merge_counts(group: pa.Table) -> pa.Table:
    model, address, n = (group[name][0].as_py() for name in ("model", "address", "n"))
    records = _unpack_records(group, n + 1)
    records = _sum_ngram_counts(records[:, :n], records[:, n])
    # Sort records by context to improve compression.
    sort_indices = np.argsort(
        (records[:, 1].astype(np.uint64) << 32) | records[:, n - 1]
    )
    return pack_records(
        records.take(sort_indices, axis=0),
        np.full(len(records), address),
        model=model,
        n=n,
    )


def _partition_followers(
    batches: Iterable[pa.RecordBatch], order: int, n_parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit (w0, bigram shard, partial unigram count) records, partitioned by w0's shard."""
    for model, _, bigrams in _iter_ngram_records(batches):
        bigram_shards = _get_shard_ids(bigrams[:, 1], len(n_parts)).astype(np.uint32)
        counts = bigrams[:, 2] if order == 1 else None
        records = _sum_ngram_counts(
            np.column_stack((bigrams[:, 0], bigram_shards)), counts
        )
        addresses = _get_shard_ids(records[:, 0], len(n_parts)) << 32
        yield from pack_records(records, addresses, model=model, n=2).to_batches()


def _build_count_histograms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for model, n, records in _iter_ngram_records(batches):
        yield from _build_histogram(model, n, records[:, n]).to_batches()


def _build_unigram_histogram(followers: pa.Table) -> pa.Table:
    records = _unpack_records(followers, 3)
    _, counts = _sum_ngram_counts(records[:, :1], records[:, 2]).T
    return _build_histogram(followers["model"][0].as_py(), 1, counts)


def _build_histogram(model: int, n: int, counts: np.ndarray) -> pa.Table:
    unique_counts, frequencies = np.unique(counts.astype(np.int64), return_counts=True)
    labels = {
        "model": np.full_like(unique_counts, model),
        "n": np.full_like(unique_counts, n),
    }
    return pa.table({**labels, "count": unique_counts, "times": frequencies})


def _partition_unigrams(followers: pa.Table) -> pa.Table:
    """Emit each word's unigram probability to its shard and to shards with bigrams ending in it."""
    (group,) = followers.drop_columns("records").slice(0, 1).to_pylist()
    records = _unpack_records(followers, 3)
    local_address = group["address"]
    ids, counts = _sum_ngram_counts(records[:, :1], records[:, 2]).T
    discount = np.array(group["discounts"])[np.minimum(counts, 3) - 1]
    probabilities = (counts - discount) / group["total"] + group["floor"]
    unigrams = np.column_stack((ids, probabilities.astype(np.float32).view(np.uint32)))
    bigram_addresses = records[:, 1].astype(np.int64) << 32
    replicas = unigrams[
        pd.Index(ids).get_indexer(records[bigram_addresses != local_address, 0])
    ]
    addresses = np.append(
        np.full(len(ids), local_address),
        bigram_addresses[bigram_addresses != local_address],
    )
    return pack_records(
        np.concatenate((unigrams, replicas)), addresses, model=group["model"], n=1
    )


def _append_text_numbers(values: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    return np.column_stack((values, text_no.view(np.uint32).reshape(-1, 2)))


def _sum_weights_by_text(
    records: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group `records` by their trailing text number and return the numbers and summed `weights`."""
    codes, text_no = pd.factorize(records[:, -2:].flatten().view(np.int64))
    return text_no, np.bincount(codes, weights)


def _partition_requests(
    batches: Iterable[pa.RecordBatch],
    order: int,
    shards: range,
    n_parts: np.ndarray,
    n_replicas: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model, texts in _group_batch_by(batch, "model"):
            row, ngrams = _extract_ngrams(texts, order, shards, len(n_parts))
            text_no = texts["text_no"].to_numpy()[row]
            addresses = _get_partition_keys(ngrams, n_parts)
            shard = addresses >> 32
            addresses += text_no % n_replicas[shard] * n_parts[shard]
            requests = _append_text_numbers(ngrams, text_no)
            yield from pack_records(requests, addresses, model=model).to_batches()


def _score_requests(requests: pa.Table, ngrams: pa.Table, order: int) -> pa.Table:
    """Compute one partition's contribution to each text's log probability, relative to the floor.

    Each request contributes log(P(w0 | context) / P(w0) * P(w1) / floor). If w0 is missing from the
    shard, the first ratio reduces to a product of backoff weights because P(w0) cancels out.
    """
    if not (len(requests) and len(ngrams)):
        return requests.select(["address", "records"]).schema.empty_table()
    queries = _unpack_records(requests, max(order, 2) + 2)
    floor = ngrams["floor"][0].as_py()
    orders = ngrams["n"].to_numpy()
    ids, probabilities = _unpack_records(ngrams.filter(orders == 1), 2).T
    # Missing keys get index -1, which selects the default value appended to each array.
    vocab = pd.Index(ids)
    unigram_probs = np.append(probabilities.view(np.float32).astype(float), floor)
    probability = base_probability = unigram_probs[vocab.get_indexer(queries[:, 0])]
    for n in range(2, min(order, orders.max()) + 1):
        order_packets = ngrams.filter(orders == n)
        *words, counts = _unpack_records(order_packets, n + 1).T
        discount = np.array(order_packets["discounts"][0].as_py())[
            np.minimum(counts, 3) - 1
        ]
        context_codes, unique_contexts = pd.factorize(context_keys := _keys(words[1:]))
        totals = np.bincount(context_codes, counts)
        discounted_probs = np.append((counts - discount) / totals[context_codes], 0)
        backoff = np.append(np.bincount(context_codes, discount) / totals, 1)
        query_contexts = _keys(queries.T[1:n])
        probability = (
            discounted_probs[
                pd.Index(context_keys + words[0]).get_indexer(
                    query_contexts + queries[:, 0]
                )
            ]
            + backoff[pd.Index(unique_contexts).get_indexer(query_contexts)]
            * probability
        )
    log_ratios = np.log(
        probability
        / base_probability
        * unigram_probs[vocab.get_indexer(queries[:, 1])]
        / floor
    )
    text_no, weights = _sum_weights_by_text(queries, log_ratios)
    weight_records = _append_text_numbers(
        weights.astype(np.float32).view(np.uint32), text_no
    )
    return pack_records(weight_records, text_no // TEXTS_PER_BLOCK)


def _merge_weights(answers: pa.Table) -> pa.Table:
    records = _unpack_records(answers, 3)
    text_no, weights = _sum_weights_by_text(records, records[:, 0].view(np.float32))
    return pa.table({"text_no": text_no, "weight": weights})
