"""Tests for the vectorized array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from opsflow.llm import words as word_module
from opsflow.llm.bloom import build_bloom_filter, may_contain
from opsflow.llm.words import TokenizedTexts, compute_rolling_hashes, split_batches

texts = st.lists(st.text("ab\0é😀 \t\n\x0b\x1c ", max_size=60), max_size=6)


@given(texts)
@settings(deadline=None)
def test_tokens_match_bytes_split_and_hash_consistently(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    actual = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(actual))
        == len(set(hashes))
        == len(set(zip(actual, hashes, strict=True)))
    )


def test_normalized_tokens_map_to_original_character_offsets():
    text = "İ “Ünï—code”, 😀 don't"
    words = TokenizedTexts(pa.array(["first", text]), folded=True)
    actual = [
        text[start:end] for start, end in zip(*words.character_spans(1), strict=True)
    ]
    assert actual == ["İ", "Ünï", "code", "😀", "don", "t"]


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
@settings(deadline=None)
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    hashes = compute_rolling_hashes(np.array(values, np.uint64), window_size).tolist()
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_split_batches_keeps_each_text_intact(monkeypatch):
    monkeypatch.setattr(word_module, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", "", "cd", "much too long", "e"]})
    slices = [
        chunk["text"].to_pylist() for chunk in split_batches([batch, batch.slice(0, 0)])
    ]
    assert slices == [["ab", "", "cd"], ["much too long"], ["e"]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = build_bloom_filter(keys.filter("id < 20000"))
    matches = may_contain(
        bloom_filter, keys.toArrow()["key"].to_numpy().view(np.uint64)
    )
    assert matches[:20_000].all() and matches[20_000:].mean() < 0.02
