"""Proposing every pair of lines that can be similar, with built-in functions only.

This is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006). A line's grams are its runs of a few words, and an edit spoils no more grams than
a gram has words. All lines sort their grams in one order, and each keeps a prefix longer than its
edits can spoil. The first gram that two similar lines share is then in both prefixes.

The order is by frequency, rarest first, so a stock phrase gets into a prefix only if it is
much of the line. Wide grams seldom recur by chance, even in a large corpus; narrow ones give short
prefixes, which leave out longer phrases. The width changes the search's cost, never its result.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.gram_counts import (
    HASH_BITS,
    LEVEL_BITS,
    GramCounter,
    level,
    low_bits,
    rank,
    short_hash,
)
from opsflow.operators.relational import compute_once, get_partition_count
from opsflow.scratch import Workspace, changed_settings

GRAM_WIDTHS = (4, 2)
EXTRA_PREFIX_GRAMS = 2
WORDS_PER_EXTRA_GRAM = 16
WORDS_PER_BAND = 1 << 24
MAX_BANDS = 3


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """How many edits may lie between two similar lines, if the longer has this `length`."""
    return ((1 - min_similarity) * length + 1e-9).cast("int")


def choose_gram_widths(min_similarity: float) -> list[int]:
    """The widths to try in turn, none so wide that the edits could spoil every gram of a line."""
    widest = max(
        n for n in range(1, max(GRAM_WIDTHS) + 1) if n * (1 - min_similarity) <= 1
    )
    return sorted({min(width, widest) for width in GRAM_WIDTHS}, reverse=True)


def find_shared_grams(
    lines: DataFrame,
    width: int,
    min_similarity: float,
    crowd_size: int,
    tokens: Column | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Each `gram` that is in several prefixes, once for each `id` among its `n_holders`.

    `lines` has a unique `id`, `n_words`, and its words in the array `tokens`, unless an expression
    for them is given. The prefixes of two similar, unequal lines share at least the smaller of
    their `n_sure` grams, which is 1 or more. A gram counts for as many `n_copies` as both have.

    Over `crowd_size` holders are a `crowd`, with the id of its `first` holder in a random order.
    For other grams both are null.

    The result comes in one part per band of lengths. Each goes through `store` before the next is
    begun, so only one band's grams are on disk at a time.
    """
    tokens = F.col("tokens") if tokens is None else tokens
    store = store or Workspace(lines.sparkSession, "grams").store
    lines = lines.filter(max_edit_distance(F.col("n_words") + 1, min_similarity) > 0)
    n_grams = F.col("n_words") + width - 1
    # Grams that occur once come first in the order, and fill the whole prefix of most lines.
    n_open = (
        _max_missing_grams(width, min_similarity) - (n_grams - F.size("ranks"))
    ).cast("int")
    bands = list(_split_by_length(lines, min_similarity))
    sizes = lines.agg(F.count("*"), F.sum(n_grams), F.max(n_grams)).first()
    counter = GramCounter(*(size or 0 for size in sizes), n_parts=len(bands))
    hot = counter.hot_grams(compute_once(lines, cut=tokens), _hash_grams("cut", width))
    hot = None if hot is None else store(hot)
    for number, band in enumerate(bands):
        buckets = counter.buckets(_grams(counter.numbered(band), tokens, width), hot)
        ranked = counter.repeated(band, buckets, crowd_size).withColumn(
            "n_open", n_open
        )
        ranked = ranked.filter("n_open >= 0").withColumn("mostly_quoted", F.lit(False))
        with changed_settings(lines.sparkSession, counter.settings(band)):
            holders = store(build_prefix_index(ranked, crowd_size))
        yield holders.withColumn("gram", F.xxhash64(F.lit(number), "gram"))


def rank_non_template_grams(
    lines: DataFrame, width: int, min_similarity: float
) -> Iterator[DataFrame]:
    """Each line's `ranks`: its grams that no template holds, of which edits can spoil `n_open`.

    `lines` is as for `shared_grams`, with the words of a `template`, or null. The grams of all
    templates come last in the order. They need no counting, so a passage is cut into grams once,
    however many lines quote it, and a gram that a line repeats takes one row.

    A line is `mostly_quoted` if its own grams do not fill its prefix. Two such lines may be similar
    without sharing any. All other similar lines meet in `prefix_holders`, whatever their templates.

    The result comes in one part per band of lengths.
    """
    by_gram = Window.partitionBy("gram")
    tallies = {"count": F.count("*"), "quoted": F.bool_or(F.isnull("id"))}
    for number, band in enumerate(_split_by_length(lines, min_similarity)):
        own, quoted = (
            _hash_grams(words, width, salt=number) for words in ("tokens", "template")
        )
        templates = (
            band.select("template").distinct().select(F.explode(quoted).alias("gram"))
        )
        yield (
            _unquoted(band, own, quoted)
            .unionByName(templates, allowMissingColumns=True)
            .withColumns({name: tally.over(by_gram) for name, tally in tallies.items()})
            .filter("NOT quoted")
            .select(
                "id",
                "n_words",
                "n_copies",
                rank(F.col("count"), F.col("gram")).alias("rank"),
            )
            .unionByName(band.select("id", "n_words"), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.expr(
                    "sort_array(flatten(collect_list(array_repeat(rank, n_copies)))) AS ranks"
                ),
            )
            .withColumn("n_open", _max_missing_grams(width, min_similarity))
            .withColumn("mostly_quoted", F.expr("size(ranks) <= n_open"))
        )


def build_prefix_index(ranked: DataFrame, crowd_size: int) -> DataFrame:
    """The rows of `shared_grams`, for lines with the columns of `own_grams`."""
    by_gram = Window.partitionBy("gram")
    n_holders = F.count("*").over(by_gram)
    # Ids may follow the alphabet, in which the first of a family is seldom a typical member.
    first = F.min_by("id", F.xxhash64("id")).over(by_gram)
    # The last holder keeps the crowds of two passages apart if the first one quotes both.
    crowd = F.xxhash64(first, F.max(F.xxhash64("id")).over(by_gram))
    crowded = n_holders > crowd_size
    # Spare grams rule out lines that meet by chance, as long ones often do. A common gram would
    # only add such lines.
    n_wanted = EXTRA_PREFIX_GRAMS + (F.col("n_words") / WORDS_PER_EXTRA_GRAM).cast(
        "int"
    )
    spare = F.filter(
        F.slice("ranks", F.col("n_open") + 2, n_wanted),
        lambda at: low_bits(F.shiftright(at, HASH_BITS), LEVEL_BITS)
        <= level(F.lit(crowd_size)),
    )
    # A mostly quoted line shows all its own grams, so the other line alone says how many are sure.
    n_sure = 1 + F.when(F.col("mostly_quoted"), EXTRA_PREFIX_GRAMS).otherwise(
        F.size(spare)
    )
    prefix = F.expr("slice(ranks, 1, n_open + n_sure)")
    return (
        compute_once(ranked, n_sure=n_sure)
        .select("id", "n_words", "n_sure", F.explode(prefix).alias("rank"))
        .groupBy(
            "id", "n_words", "n_sure", low_bits(F.col("rank"), HASH_BITS).alias("gram")
        )
        .agg(F.count("*").alias("n_copies"))
        .select(
            "*",
            n_holders.alias("n_holders"),
            F.when(crowded, first).alias("first"),
            F.when(crowded, crowd).alias("crowd"),
        )
        .filter("n_holders > 1")
    )


def find_candidate_pairs(holders: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs `low_id` < `high_id` of about equal length that share enough of these grams."""
    holders = holders.repartition(get_partition_count(holders), "gram")
    low = holders.alias("low")
    high = holders.alias("high").hint("shuffle_hash")
    n_edits = max_edit_distance(
        F.greatest("low.n_words", "high.n_words"), min_similarity
    )
    return (
        low.join(high, "gram")
        .filter("low.id < high.id")
        .filter(F.expr("greatest(1, abs(low.n_words - high.n_words))") <= n_edits)
        .selectExpr(
            "low.id AS low_id",
            "high.id AS high_id",
            "least(low.n_sure, high.n_sure) AS n_sure",
            "least(low.n_copies, high.n_copies) AS n_copies",
        )
        .groupBy("low_id", "high_id", "n_sure")
        .agg(F.sum("n_copies").alias("n_shared"))
        .filter("n_shared >= n_sure")
        .select("low_id", "high_id")
    )


def _max_missing_grams(width: int, min_similarity: float) -> Column:
    """How many of a line's grams a similar line may lack."""
    return (width * (1 - min_similarity) * F.col("n_words") + 1e-6).cast("int")


def _split_by_length(lines: DataFrame, min_similarity: float) -> Iterator[DataFrame]:
    """Parts of about equally many words. They overlap, so any two similar lines share one."""
    n_words = lines.agg(F.sum("n_words")).first()[0] or 0
    n_bands = min(MAX_BANDS, n_words // WORDS_PER_BAND + 1)
    length, cuts = F.col("n_words"), []
    if n_bands > 1:
        shares = [band / n_bands for band in range(1, n_bands)]
        (cuts,) = lines.agg(F.percentile(length, shares, length)).first()
    for least, beyond in pairwise([0, *sorted(set(map(int, cuts))), None]):
        band = lines.filter(
            length >= least - max_edit_distance(F.lit(least), min_similarity)
        )
        yield band if beyond is None else band.filter(length < beyond)


def _hash_gram(words: str, end: Column, width: int, salt: int = 0) -> Column:
    """The hash of the gram up to `end`. Empty words at each end put all words into equally many."""
    gram = (F.coalesce(F.get(words, end - back), F.lit("")) for back in range(width))
    return short_hash(F.lit(salt), *gram)


def _grams(lines: DataFrame, tokens: Column, width: int) -> DataFrame:
    """The hash of every `gram`, with its `line_no`."""
    return (
        compute_once(lines, cut=tokens)
        .withColumn("end", F.expr(f"explode(sequence(0, n_words + {width - 2}))"))
        .select("line_no", _hash_gram("cut", F.col("end"), width).alias("gram"))
    )


def _hash_grams(words: str, width: int, salt: int = 0) -> Column:
    """The hashes of all grams of the array `words`, as one array. It is empty for null."""
    ends = F.concat(words, F.array_repeat(F.lit(""), width - 1))
    return F.coalesce(
        F.transform(ends, lambda _, end: _hash_gram(words, end, width, salt)), F.array()
    )


def _unquoted(lines: DataFrame, own: Column, quoted: Column) -> DataFrame:
    """Each distinct `gram` of a line's array `own` that is not `quoted`, with its `n_copies`."""
    # Own grams are made odd and quoted ones even. Sorted, a quoted gram stands before its copies.
    marked = F.concat(
        F.transform(own, lambda gram: 2 * gram + 1),
        F.transform(quoted, lambda gram: 2 * gram),
    )
    edges = "filter(sequence(0, size(marked)), i -> NOT get(marked, i) <=> get(marked, i - 1))"
    runs = """transform(slice(edges, 1, size(edges) - 1), (start, run) -> IF(
        marked[start] % 2 = 1 AND NOT get(marked, start - 1) <=> marked[start] - 1,
        struct(marked[start] DIV 2 AS gram, edges[run + 1] - start AS n_copies),
        NULL
    ))"""
    lines = compute_once(
        compute_once(lines, marked=F.sort_array(marked)), edges=F.expr(edges)
    )
    return lines.selectExpr("id", "n_words", f"inline(array_compact({runs}))")
