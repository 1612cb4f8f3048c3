"""Cluster lines by edit similarity using only built-in functions, with no false negatives.

Similar lines share an n-gram in their prefixes (see `prefixes`). Lines that share a rare n-gram are
compared pairwise, encoded as strings with one symbol per word.

A frequent n-gram, such as one from a template filled with many dates, forms a hot bucket (`crowd`),
whose pairs are not enumerated. Instead, each member is compared with the bucket's first line, which
merges most components in linear time. Lines in buckets that still span several components are
prefix-filtered again, on their own and with shorter n-grams, to separate those that only quote the
same passage. That pass counts only the n-grams in which a line differs from its bucket's first
line; lines with too few of these stay in their buckets. What remains is usually one large component
and a few outliers, and only the outliers are compared with the other members. Buckets with many
outliers are split into short n-grams (`piece`) and take two more passes:

1. For each of its n-grams, a string is compared with the first string that contains it. This merges
   more near-duplicate clusters and edit chains.
2. Each string is compared with strings in other components that contain one of its rarest n-grams.
   This finds all remaining edges while skipping n-grams shared only through the template.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.gram_counts import low_bits
from opsflow.llm.prefixes import (
    max_edit_distance,
    choose_gram_widths,
    find_candidate_pairs,
    rank_non_template_grams,
    build_prefix_index,
    find_shared_grams,
)
from opsflow.operators.graphs import connected_components
from opsflow.operators.relational import compute_once, skew_join, get_partition_count
from opsflow.scratch import Workspace

NGRAM_LENGTHS = (1, 2, 3, 4)
HOT_BUCKET_SIZE = 128
MIN_TEMPLATE_GRAMS = 6
MAX_TEMPLATE_RATIO = 5
HIGH_EDIT_THRESHOLD = 40
# Each Spark bitmap holds 32,768 bits, so this caps the broadcast at 32 MB.
MAX_BROADCAST_BITMAPS = 8192
BITMAP_BUCKET_EXPR = "shiftright(id, 15) AS stretch"
BIT_POSITION_EXPR = "(id & 32767)"


def find_duplicate_positions(
    lines: DataFrame, min_similarity: float, crowd_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return the `place` of each line in the same connected component as an earlier line.

    `lines` has a unique `id`, a unique, sortable `place`, a distinct `words` string delimited by
    single spaces, and `n_words`, all non-null. Two lines share an edge if
    1 - word edit distance / longer word count is at least `min_similarity`. An n-gram shared by
    more than `crowd_size` lines forms a hot bucket.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    workspace = Workspace(lines.sparkSession, "edit-groups")
    duplicate_positions, temp_tables = [], []

    def merge_components(
        pairs: DataFrame, rows: DataFrame, *known_edges: DataFrame
    ) -> DataFrame:
        edges = reduce(
            DataFrame.unionByName, known_edges, _verified(pairs, rows, min_similarity)
        )
        components = connected_components(edges)
        duplicate_positions.append(
            components.filter("node != component").selectExpr("node AS place")
        )
        return _relabel_components(rows, components)

    def store_temp(df: DataFrame) -> DataFrame:
        temp_tables.append(workspace.store(df))
        return temp_tables[-1]

    def generate_candidates(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        # N-grams from one passage map to few distinct first lines, so a line is in few hot buckets.
        hot_postings = postings.filter("crowd IS NOT NULL")
        buckets = store_temp(
            hot_postings.groupBy("crowd", "first", "id", "n_words").count()
        )
        pairs = find_candidate_pairs(postings.filter("crowd IS NULL"), min_similarity)
        first_line_pairs = buckets.filter("first != id").select("first", "id")
        return buckets, store_temp(pairs.union(first_line_pairs).distinct())

    max_width, *smaller_widths = choose_gram_widths(min_similarity)
    bands = find_shared_grams(
        lines, max_width, min_similarity, crowd_size, F.split("words", " "), store_temp
    )
    buckets, pairs = generate_candidates(reduce(DataFrame.unionByName, bands))
    rows = store_temp(
        _encode_words_as_symbols(
            _join_pair_lines(lines, pairs, store_temp(_build_id_bitmaps(pairs)))
        )
    )
    # Most members of a cluster match its first line, so they need not be compared with each other.
    checked_pairs = store_temp(
        pairs.groupBy("high_id").agg(F.min("low_id").alias("low_id"))
    )
    matched_pairs = store_temp(_verified(checked_pairs, rows, min_similarity))
    rows = store_temp(
        _filter_unresolved_rows(
            buckets,
            merge_components(
                _filter_unresolved_pairs(pairs, checked_pairs, matched_pairs),
                rows,
                matched_pairs,
            ),
        )
    )
    if smaller_widths and not rows.isEmpty():
        bands = rank_non_template_grams(
            store_temp(_with_templates(rows, buckets)),
            min(smaller_widths),
            min_similarity,
        )
        ranked_ngrams = reduce(DataFrame.unionByName, map(store_temp, bands))
        retained_members = _filter_rows_in_buckets(
            buckets, ranked_ngrams.filter("mostly_quoted")
        )
        buckets, pairs = generate_candidates(
            store_temp(build_prefix_index(ranked_ngrams, crowd_size))
        )
        buckets = store_temp(
            buckets.unionByName(retained_members).select("crowd", "id").distinct()
        )
        rows = store_temp(
            _filter_unresolved_rows(buckets, merge_components(pairs, rows))
        )
    if not rows.isEmpty():
        buckets = buckets.select("crowd", "id")
        members = store_temp(_get_bucket_members(buckets, rows))
        has_few_outliers = F.col("n_outsiders") <= crowd_size
        pairs = _pair_across_components(
            members.filter(has_few_outliers), min_similarity
        )
        buckets = members.filter(~has_few_outliers).select("crowd", "id")
        if not buckets.isEmpty():
            ngrams = store_temp(_pieces(_filter_rows_in_buckets(rows, buckets)))
            pairs = pairs.union(_pair_with_first_id(ngrams, "piece", "start"))
        rows = store_temp(
            _filter_unresolved_rows(buckets, merge_components(store_temp(pairs), rows))
        )
    if not rows.isEmpty():
        ngrams = store_temp(_pieces(rows))
        probe_ngrams = store_temp(_select_rarest_ngrams(ngrams, min_similarity))
        merge_components(
            store_temp(_pair_by_rare_ngrams(probe_ngrams, ngrams, min_similarity)), rows
        )
    result = workspace.store(reduce(DataFrame.unionByName, duplicate_positions))
    workspace.release(*temp_tables)
    return result


def _build_id_bitmaps(pairs: DataFrame) -> DataFrame:
    """Encode the ids in `pairs` as one `bitmap` per id range (`stretch`)."""
    ids = pairs.selectExpr("explode(array(low_id, high_id)) AS id")
    return ids.groupBy(F.expr(BITMAP_BUCKET_EXPR)).agg(
        F.expr(f"bitmap_construct_agg({BIT_POSITION_EXPR}) AS bitmap")
    )


def _join_pair_lines(
    lines: DataFrame, pairs: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Return the lines in `pairs`, broadcasting `bitmaps` when they fit to avoid shuffling text."""
    if bitmaps.count() > MAX_BROADCAST_BITMAPS:
        ids = pairs.selectExpr("explode(array(low_id, high_id)) AS id").distinct()
        return skew_join(lines, ids.hint("shuffle_hash"), ["id"], "left_semi")
    byte_expr = f"int(conv(hex(substring(bitmap, int({BIT_POSITION_EXPR} DIV 8) + 1, 1)), 16, 10))"
    lines_with_bitmap = lines.selectExpr("*", BITMAP_BUCKET_EXPR).join(
        F.broadcast(bitmaps), "stretch"
    )
    return lines_with_bitmap.filter(
        f"getbit({byte_expr}, int({BIT_POSITION_EXPR} % 8)) = 1"
    ).select(lines.columns)


def _filter_unresolved_pairs(
    pairs: DataFrame, checked_pairs: DataFrame, matched_pairs: DataFrame
) -> DataFrame:
    """Return the unchecked `pairs`, excluding those where both lines matched the same line."""
    outcomes = skew_join(
        checked_pairs,
        matched_pairs.selectExpr("high_id", "low_id AS hub"),
        ["high_id"],
        "left",
    )
    pairs = skew_join(
        pairs, outcomes.withColumnRenamed("low_id", "tried_id"), ["high_id"]
    )
    low_matches = matched_pairs.selectExpr("high_id AS low_id", "low_id AS low_hub")
    return (
        skew_join(pairs.filter("low_id != tried_id"), low_matches, ["low_id"], "left")
        .filter("(hub = low_hub) IS NOT TRUE")
        .select("low_id", "high_id")
    )


def _encode_words_as_symbols(lines: DataFrame) -> DataFrame:
    """Encode each line as `symbols`, one character per word, and assign it its own `component`.

    This lets `levenshtein` compute word-level edit distance. Each word is hashed to one of the
    roughly one million code points outside the Basic Multilingual Plane.
    """
    code_points = F.transform(
        F.split("words", " "),
        lambda word: F.lpad(F.hex(low_bits(F.xxhash64(word), 20) + (1 << 16)), 8, "0"),
    )
    symbols = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    return lines.select(
        "id", F.col("place").alias("component"), symbols.alias("symbols")
    )


def _with_templates(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each row's `tokens` and a tokenized `template`, the first line of one of its buckets.

    Prefers a template in the row's own component, then the one sharing the most n-grams. Templates
    that are linked by only a few n-grams, or are much longer than the row, are not worth comparing.
    """
    overlaps = buckets.groupBy("first", "id", "n_words").agg(
        F.sum("count").alias("n_quoted")
    )
    overlaps = skew_join(overlaps, rows.select("id", "component"), ["id"])
    first_lines = rows.selectExpr(
        "id AS first", "component AS first_component", "symbols AS template"
    )
    templates = (
        skew_join(overlaps, first_lines, ["first"])
        .withColumn("linked", F.expr("component = first_component"))
        .filter(f"linked OR n_quoted >= {MIN_TEMPLATE_GRAMS}")
        .filter(f"length(template) <= {MAX_TEMPLATE_RATIO} * n_words")
        .groupBy("id")
        .agg(F.expr("max_by(template, struct(linked, n_quoted, first)) AS template"))
    )
    return skew_join(rows, templates, ["id"], "left").selectExpr(
        "id",
        "split(symbols, '') AS tokens",
        "length(symbols) AS n_words",
        "split(template, '') AS template",
    )


def _get_bucket_members(buckets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return bucket members with the `largest` component and the count outside it (`n_outsiders`)."""
    lengths = rows.select("id", "component", F.length("symbols").alias("n_symbols"))
    members = skew_join(buckets, lengths, ["id"])
    bucket_stats = (
        members.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
        )
    )
    return skew_join(members, bucket_stats.filter("n_outsiders > 0"), ["crowd"])


def _pair_across_components(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each outlier's id with those of similar-length lines in its bucket's other components."""
    low = _prefix_columns(members.filter("component != largest"), "low", key="crowd")
    high = _prefix_columns(members, "high", key="crowd")
    max_edits = max_edit_distance(
        F.greatest("low_n_symbols", "high_n_symbols"), min_similarity
    )
    return (
        skew_join(high, low, ["crowd"])
        .filter("high_component = high_largest OR low_component < high_component")
        .filter(F.expr("greatest(1, abs(low_n_symbols - high_n_symbols))") <= max_edits)
        .select("low_id", "high_id")
        .distinct()
    )


def _pair_with_first_id(rows: DataFrame, *keys: str) -> DataFrame:
    """Pair each row's id with the minimum id that has the same `keys`."""
    min_ids = rows.groupBy(*keys).agg(F.min("id").alias("low_id"))
    pairs = skew_join(rows, min_ids, list(keys)).filter("id != low_id")
    return pairs.selectExpr("low_id", "id AS high_id").distinct()


def _pair_by_rare_ngrams(
    probe_ngrams: DataFrame, ngrams: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate id pairs across components, with no false negatives.

    Joins at the component level before expanding to members, to avoid self-joining large components.
    """
    low = _prefix_columns(probe_ngrams, "low")
    high = _prefix_columns(ngrams.select(probe_ngrams.columns).distinct(), "high")
    component_pairs = skew_join(
        low.drop("low_id").distinct(), high.drop("high_id").distinct(), ["piece"]
    ).filter("low_component != high_component")
    length_diff = F.col("low_n_symbols") - F.col("high_n_symbols")
    pairs = component_pairs.filter(
        length_diff.between(
            0, max_edit_distance(F.col("low_n_symbols"), min_similarity)
        )
    )
    for side, members in (("low", low), ("high", high)):
        pairs = skew_join(
            pairs, members, ["piece", f"{side}_component", f"{side}_n_symbols"]
        )
    return pairs.select("low_id", "high_id").distinct()


def _select_rarest_ngrams(ngrams: DataFrame, min_similarity: float) -> DataFrame:
    """Select each string's k + 1 rarest disjoint n-grams, of the most selective length, as probes.

    k edits can change at most k of them, so at least one probe from the longer of two similar
    strings occurs in the other.
    """
    string_keys = ["component", "id", "n_symbols"]
    disjoint_ngrams = ngrams.withColumns(
        {
            "length": F.length("piece"),
            "k": max_edit_distance(F.col("n_symbols"), min_similarity),
        }
    ).filter("k > 0 AND start % length = 0")
    rarity_rank = F.row_number().over(
        Window.partitionBy("id", "length").orderBy("count", "start")
    )
    return (
        skew_join(disjoint_ngrams, ngrams.groupBy("piece").count(), ["piece"])
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= k + 1")
        .groupBy(*string_keys, "k", "length")
        .agg(F.sum("count").alias("n_holders"), F.collect_list("piece").alias("pieces"))
        .filter("size(pieces) > k")
        .groupBy(*string_keys)
        .agg(F.expr("min_by(pieces, struct(n_holders, length)) AS pieces"))
        .select(*string_keys, F.explode(F.array_distinct("pieces")).alias("piece"))
    )


def _pieces(rows: DataFrame) -> DataFrame:
    """Explode each string into n-grams (`piece`), with their `start` and the string's `n_symbols`."""
    ngram_patterns = (F.lit(f"(?s)(?=(.{{{length}}})).") for length in NGRAM_LENGTHS)
    ngrams_by_length = (
        F.regexp_extract_all("symbols", pattern) for pattern in ngram_patterns
    )
    return (
        rows.repartition(get_partition_count(rows), "id")
        .withColumn("n_symbols", F.length("symbols"))
        .withColumn("pieces", F.explode(F.array(*ngrams_by_length)))
        .select("*", F.posexplode("pieces").alias("start", "piece"))
        .drop("symbols", "pieces")
    )


def _verified(pairs: DataFrame, rows: DataFrame, min_similarity: float) -> DataFrame:
    """Return the id pairs that meet `min_similarity`, as edges between their components."""
    for side in ("low", "high"):
        pairs = skew_join(pairs, _prefix_columns(rows, side), [f"{side}_id"])
    max_length = F.greatest(F.length("low_symbols"), F.length("high_symbols"))
    cross_component_pairs = (
        pairs.withColumn("n_edits", max_edit_distance(max_length, min_similarity))
        .filter("low_component != high_component")
        .repartition(get_partition_count(pairs), "low_id", "high_id")
    )
    # Each word missing from the other line costs an edit, which gives a linear-time lower bound.
    missing_count_expr = "length(translate(low_symbols, high_symbols, ''))"
    distance_expr = f"""IF(
        n_edits >= {HIGH_EDIT_THRESHOLD} AND {missing_count_expr} > n_edits,
        -1,
        levenshtein(low_symbols, high_symbols, n_edits)
    )"""
    return (
        compute_once(cross_component_pairs, distance=F.expr(distance_expr))
        .filter("distance >= 0")
        .selectExpr(
            "low_id", "high_id", "low_component AS src", "high_component AS dst"
        )
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.selectExpr("node AS component", "component AS merged")
    joined = skew_join(rows, label_mapping, ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_unresolved_rows(buckets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the `rows` in hot buckets that span multiple components."""
    members = skew_join(buckets, rows.drop("symbols"), ["id"])
    split_flags = members.groupBy("crowd").agg(
        F.expr("min(component) != max(component) AS split")
    )
    return _filter_rows_in_buckets(
        rows, skew_join(buckets, split_flags.filter("split"), ["crowd"], "left_semi")
    )


def _filter_rows_in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_join(rows, buckets.select("id").distinct(), ["id"], "left_semi")


def _prefix_columns(rows: DataFrame, end: str, key: str = "piece") -> DataFrame:
    """Rename every column except the join `key` to `<end>_<name>`, for one side of a pair."""
    return rows.toDF(
        *(name if name == key else f"{end}_{name}" for name in rows.columns)
    )
