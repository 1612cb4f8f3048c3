"""Tests for substring deduplication against a brute-force index of all k-word windows."""

from random import Random

import pytest
from opsflow.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm import corpus
from tests.support import assert_rows, table_rows


def brute_force(rows, k):
    """Yield (doc_id, word count, retained words) for each row."""
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - k + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + k]), doc_id)
    for doc_id, words in tokenized_rows:
        removed_positions = {
            start + offset
            for start in range(len(words) - k + 1)
            if doc_id is not None
            and first_doc_by_window[tuple(words[start : start + k])] < doc_id
            for offset in range(k)
        }
        yield doc_id, len(words), [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


@pytest.mark.parametrize(
    "k, letters", [(2, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (13, "ab")]
)
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, k, letters):
    rng = Random(k)
    rows = [(n, " ".join(rng.choices(letters, k=rng.randrange(70)))) for n in range(80)]
    rows += [
        (100, "z " * 50),
        (101, "z " * 20),
        (-5, rows[7][1]),
        *corpus.edge_case_rows(),
    ]
    result = remove_repeated_spans(
        corpus.with_conflicting_columns(corpus.make_documents(spark, rows)), k
    )
    result = result.collect()
    corpus.assert_conflicting_columns_preserved(result)
    actual = [(r.doc_id, r.n_words, (r.text or "").encode().split()) for r in result]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, k), key=repr)
    assert all(
        r.n_words - r.n_removed == len((r.text or "").encode().split()) for r in result
    )
    assert [r.doc_id for r in result if r.text is None] == [9000]


def test_removes_shared_passage_as_single_span_and_preserves_whitespace(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    rows = [
        (1, f"first {passage} end"),
        (2, f"A\tb\n{passage.replace(' ', '  ')} \nC  d\n"),
    ]
    docs = corpus.make_documents(spark, rows)
    assert_rows(find_repeated_spans(docs), [(2, 2, 62, 1, 1)])
    assert_rows(
        remove_repeated_spans(docs).select("text"), [(rows[0][1],), ("A\tb\nC  d\n",)]
    )
