"""Test that edit-similarity grouping finds every match without enumerating hot-bucket pairs."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from opsflow.llm import edit_groups, prefixes
from opsflow.llm.edit_groups import HOT_BUCKET_SIZE, find_duplicate_positions
from tests.llm import corpus

LINES_SCHEMA = pa.schema(
    {"place": pa.int64(), "words": pa.string(), "n_words": pa.int32()}
)


def get_first_positions(spark, strings, min_similarity, crowd_size=HOT_BUCKET_SIZE):
    first_positions = {
        string: position for position, string in reversed(list(enumerate(strings)))
    }
    rows = [
        (position, " ".join(string), len(string))
        for string, position in first_positions.items()
    ]
    lines_df = corpus.make_frame(spark, LINES_SCHEMA, rows).selectExpr(
        "*", "xxhash64(place) AS id"
    )
    duplicates_df = find_duplicate_positions(lines_df, min_similarity, crowd_size)
    return set(first_positions.values()) - set(
        duplicates_df.toArrow()["place"].to_pylist()
    )


def symbol(number):
    return chr(0x10000 + number)


@pytest.mark.parametrize("crowd_size", [8, 300])
@pytest.mark.parametrize("min_similarity, n_symbols", [(0.8, 3), (0.6, 7)])
def test_groups_match_brute_force(spark, min_similarity, n_symbols, crowd_size):
    random = Random(0)
    alphabet = [symbol(n) for n in range(n_symbols)]
    strings = [
        "".join(random.choices(alphabet, k=random.randint(1, 11))) for _ in range(300)
    ]

    def is_similar(i, j):
        a, b = strings[i], strings[j]
        similarity = 1 - corpus.edit_distance(a, b) / max(len(a), len(b))
        return similarity >= min_similarity - 1e-9

    expected = set(
        corpus.brute_force_components(range(len(strings)), is_similar).values()
    )
    assert 50 < len(expected) < 250
    assert get_first_positions(spark, strings, min_similarity, crowd_size) == expected


def test_handles_hot_buckets_of_templated_lines(spark):
    """An all-pairs comparison of these 18,000 strings would produce 160 million pairs."""
    dissimilar = [f"abcd{symbol(n) * 3}" for n in range(5_000)]
    near_duplicates = [f"abwxyz{symbol(n)}" for n in range(5_000)]
    chained = [
        "mno" + "".join(map(symbol, digits)) for digits in product(range(20), repeat=3)
    ]
    strings = dissimilar + near_duplicates + chained
    assert get_first_positions(spark, strings, 0.8) == {*range(5_000), 5_000, 10_000}


def test_skips_segmentation_for_lines_sharing_only_one_passage(spark, monkeypatch):
    monkeypatch.setattr(
        edit_groups, "_pieces", lambda df: pytest.fail("Lines were cut.")
    )
    random = Random(0)
    passage = [f"quotation{n}" for n in range(15)]
    vocabulary = [f"{n:x}" for n in range(256)]
    texts = [passage + random.choices(vocabulary, k=25) for _ in range(300)]
    texts.append([*texts[7][:-1], "edited"])
    rows = [
        (position, " ".join(words), len(words)) for position, words in enumerate(texts)
    ]
    lines_df = corpus.make_frame(spark, LINES_SCHEMA, rows).selectExpr(
        "*", "place AS id"
    )
    assert [row.place for row in find_duplicate_positions(lines_df, 0.8).collect()] == [
        300
    ]


def test_skips_segmentation_for_cluster_with_few_outliers(spark, monkeypatch):
    monkeypatch.setattr(
        edit_groups, "_pieces", lambda df: pytest.fail("Lines were cut.")
    )
    lines = corpus.make_cluster_with_outliers()
    rows = [(position, line, len(line.split())) for position, line in enumerate(lines)]
    duplicates_df = find_duplicate_positions(
        corpus.make_frame(spark, LINES_SCHEMA, rows).selectExpr("*", "place AS id"), 0.8
    )
    assert sorted(row.place for row in duplicates_df.collect()) == [*range(1, 301), 302]


def test_repetitive_lines_are_not_paired_on_the_most_frequent_word(spark):
    runs_sql = "array_repeat('the', 30), array_repeat('a' || id, 35), array_repeat('b' || id, 35)"
    lines_df = spark.range(200).selectExpr(
        "id", f"concat({runs_sql}) AS tokens", "100 AS n_words"
    )
    (shared_grams_df,) = prefixes.find_shared_grams(lines_df, 2, 0.8, HOT_BUCKET_SIZE)
    assert shared_grams_df.collect() == []


def test_repeated_gram_in_hot_bucket_line_produces_one_row(spark, gram_rows):
    strings = [
        "a" * 100 + symbol(2 * n) * 100 + symbol(2 * n + 1) * 100 for n in range(200)
    ]
    assert get_first_positions(spark, [*strings, strings[7][20:]], 0.8) == set(
        range(200)
    )
    first_pass_count, second_pass_count = gram_rows
    assert first_pass_count > 201 * 300 and second_pass_count <= 201 * 7


@pytest.mark.parametrize("words_per_band", [1_000, prefixes.WORDS_PER_BAND])
def test_finds_all_matches_among_lines_with_shared_passages(
    spark, monkeypatch, words_per_band
):
    """Lines range from fully shared to mostly unique text, each with a near-threshold variant."""
    monkeypatch.setattr(prefixes, "WORDS_PER_BAND", words_per_band)
    random = Random(words_per_band)
    alphabet = [symbol(n) for n in range(60)]
    strings = []
    passages = [random.choices(alphabet, k=20) for _ in range(2)]
    for _ in range(80):
        leading_words = random.choices(
            alphabet, k=random.randrange(9)
        ) * random.randint(1, 2)
        words = leading_words + random.choice(passages)[random.randrange(6) :]
        for n_edits in (random.randrange(3), len(words) // 5 + random.randrange(2)):
            for _ in range(n_edits):
                index = random.randrange(len(words))
                words[index : index + 1] = random.choice(
                    [[], ["x"], [words[index], "y"]]
                )
            strings.append("".join(words))

    def is_similar(i, j):
        a, b = strings[i], strings[j]
        return 5 * corpus.edit_distance(a, b) <= max(len(a), len(b))

    expected = set(
        corpus.brute_force_components(range(len(strings)), is_similar).values()
    )
    assert 30 < len(expected) < 130
    assert get_first_positions(spark, strings, 0.8, crowd_size=2) == expected


def test_mostly_quoted_flags_only_lines_with_few_non_template_grams(spark):
    passage = list("abcdefghij")
    other_passage = list("klmnopqrst")
    rows = [
        (0, passage, passage),
        (1, [*passage, "x"], passage),
        (2, [*passage, "x"], None),
        (3, passage + other_passage, passage),
        (4, passage + ["x"] * 10, passage),
        (5, other_passage, None),
    ]
    lines_df = spark.createDataFrame(
        rows, "id long, tokens array<string>, template array<string>"
    )
    (ranked_df,) = prefixes.rank_non_template_grams(
        lines_df.selectExpr("*", "size(tokens) AS n_words"), 2, 0.8
    )
    actual = sorted(ranked_df.collect())
    assert [len(row.ranks) for row in actual] == [0, 2, 2, 11, 11, 11]
    assert [row.id for row in actual if row.mostly_quoted] == [0, 1, 2]


def test_finds_all_matches_across_length_bands(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "WORDS_PER_BAND", 100)
    longer = ["".join(symbol(100 * n + i) for i in range(n)) for n in range(5, 60)]
    shorter = [string[len(string) // 5 :] for string in longer]
    assert get_first_positions(spark, longer + shorter, 0.8) == set(range(len(longer)))


def test_members_matching_their_representative_are_not_compared_again(
    spark, monkeypatch
):
    original_verify = edit_groups._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(edit_groups, "_verified", count_and_verify)
    assert get_first_positions(
        spark, [f"abcdefghijklmno{symbol(n)}" for n in range(60)], 0.8
    ) == {0}
    assert sum(pair_counts) == 59


@pytest.mark.parametrize("max_bitmaps", [0, 8192])
def test_long_lines_match_at_but_not_below_similarity_threshold(
    spark, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(edit_groups, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    first, second = (
        "".join(symbol(start + n) for n in range(300)) for start in (0, 300)
    )
    strings = [first, "x" * 60 + first[60:], second, "y" * 61 + second[61:]]
    assert get_first_positions(spark, strings, 0.8) == {0, 2, 3}


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        get_first_positions(spark, [], 0)
