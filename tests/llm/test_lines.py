"""Tests for line deduplication against a brute-force, all-pairs reference."""

import re
from itertools import product
from random import Random

import pytest

from opsflow.llm.lines import dedup_lines
from tests.llm import corpus
from tests.support import assert_rows


def tokenize(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def brute_force(rows, min_similarity):
    def is_similar(a, b):
        max_edits = (1 - min_similarity + 1e-9) * max(len(a), len(b))
        return corpus.edit_distance(a, b) <= max_edits

    distinct_lines = {
        tokenize(line) for _, text in rows for line in (text or "").split("\n")
    } - {()}
    components = corpus.brute_force_components(distinct_lines, is_similar)
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in (lines := text.split("\n")):
            if not tokenize(line) or components[tokenize(line)] not in seen:
                retained_lines.append(line)
                seen.add(components.get(tokenize(line)))
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("percent", [80, 50, 30])
def test_removes_lines_at_similarity_threshold_but_not_below(spark, percent):
    """Edits are evenly spaced to leave as few shared n-grams as possible."""
    rows, duplicate_ids = [], []
    for n, edit_type, extra_edits in product(
        range(5, 61), ("changed", "shorter", "longer"), (0, 1)
    ):
        words = [f"w{len(rows)}x{i}" for i in range(n)]
        n_edits = n * (100 - percent) // 100 + extra_edits
        edited = list(words)
        for i in range(n_edits):
            pos = (2 * i + 1) * n // (2 * n_edits)
            edited[pos] = f"{words[pos]}y" if edit_type == "changed" else ""
        for line in (edited, words) if edit_type == "longer" else (words, edited):
            rows.append((len(rows), " ".join(line)))
        if not extra_edits:
            duplicate_ids.append((len(rows) - 1,))
    result_df = dedup_lines(
        corpus.make_documents(spark, rows), min_similarity=percent / 100
    )
    assert_rows(result_df.filter("n_removed > 0").select("doc_id"), duplicate_ids)


def test_clusters_of_edited_and_reordered_lines_match_brute_force(spark):
    """A reordered line shares all words with the original but must form a separate cluster."""
    rng, lines = Random(0), []
    for cluster_id in range(3):
        words = corpus.generate_text(cluster_id, 40).split()
        for ordering in (words, words[::-1]):
            for _ in range(25):
                edited = list(ordering)
                for _ in range(rng.randrange(3)):
                    edited[rng.randrange(40)] = rng.choice("abc")
                swap_pos = rng.randrange(39)
                edited[swap_pos : swap_pos + 2] = edited[swap_pos : swap_pos + 2][::-1]
                lines.append(" ".join(edited))
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    result_df = dedup_lines(
        corpus.make_documents(spark, rows), min_similarity=0.88, crowd_size=4
    )
    expected = list(brute_force(rows, 0.88))
    assert 50 < sum(row[3] for row in expected) < 144
    assert_rows(result_df.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_handles_casing_punctuation_blank_lines_and_edge_case_rows(spark):
    rows = [
        (2, "SIGN UP, für Émails!\n\nown line\n---\nOwn line.\n"),
        (1, "sign up für émails\n\n---"),
        (3, "sign  up für émails\r"),
        (9999, corpus.generate_text("long", 40_000)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows + corpus.edge_case_rows())
    )
    actual = dedup_lines(docs).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    expected = [
        (2, "\nown line\n---\n"),
        rows[1],
        (3, ""),
        (9999, ""),
        *corpus.edge_case_rows(),
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((row.doc_id, row.text)) for row in actual
    )
    counts = {row.doc_id: (row.n_lines, row.n_removed) for row in actual}
    assert [counts[n] for n in (2, 3, 9000, 9001)] == [(6, 2), (1, 1), (0, 0), (1, 0)]


def test_splits_words_on_separators_but_not_combining_marks(spark):
    duplicates = ["a 𠀀", "  A   𠀀  ", "a , 𠀀 !", "a_𠀀", "a\t\u00a0𠀀", "a😀𠀀 😀"]
    non_duplicates = ["a𠀀", "a\u0301 𠀀", "a 𠀀 1", "a", "   ", "   "]
    result_df = dedup_lines(
        corpus.make_documents(spark, list(enumerate(duplicates + non_duplicates)))
    )
    assert_rows(
        result_df.filter("n_removed > 0").select("doc_id"), [(n,) for n in range(1, 6)]
    )


def test_short_lines_that_share_their_longest_word_are_not_compared(spark):
    """Comparing these lines would generate over a billion candidate pairs."""
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "'Document ' || (id % 49999) AS text"
    )
    assert_rows(dedup_lines(docs).filter("n_removed > 0").select("doc_id"), [(49_999,)])


def test_templated_log_lines_are_not_compared_pairwise(spark):
    """All lines share a prefix, but different timestamps fall below the similarity threshold."""
    time_expr = "format_string('%02d:%02d:%02d', n DIV 3600, n DIV 60 % 60, n % 60)"
    docs = spark.range(50_001).selectExpr("id AS doc_id", "id % 50000 AS n")
    docs = docs.selectExpr(
        "doc_id", f"IF(doc_id = n, 'Received ', 'RECEIVED ') || {time_expr} AS text"
    )
    assert_rows(dedup_lines(docs).filter("n_removed > 0").select("doc_id"), [(50_000,)])


def test_long_lines_are_compared_without_truncation(spark):
    lines = [corpus.generate_text(n, 4_096 + n) for n in range(13)]
    rows = [
        *enumerate(lines),
        *((100 + n, f"added {line}") for n, line in enumerate(lines)),
    ]
    duplicates_df = dedup_lines(corpus.make_documents(spark, rows)).filter(
        "n_removed > 0"
    )
    assert_rows(duplicates_df.select("doc_id"), [(100 + n,) for n in range(13)])
