"""Tests for the Kneser-Ney language model against a recursive reference implementation."""

from collections import Counter, defaultdict
from math import exp, log
from pathlib import Path

import pyarrow as pa
import pytest

from opsflow.llm import kneser_ney
from tests.llm import corpus
from tests.support import table_rows


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(ngram_counts.values())
            for k in (1, 2, 3):
                y = count_of_counts[1] / max(
                    1, count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimate = (
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    if count_of_counts[k]
                    else 0
                )
                self.discounts[n, k] = estimate if 0 < estimate < k else k / 2

    def ngrams(self, text):
        words = ["<s>"] * (self.order - 1) + text.split() + ["</s>"]
        return [
            tuple(words[n : n + self.order]) for n in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + kneser_ney.UNSEEN_VOCAB_SIZE)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram), min(n, 3)] for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        return exp(-sum(log(self.probability(ngram)) for ngram in ngrams) / len(ngrams))


@pytest.mark.parametrize("order, bytes_per_group", [(2, 100), (3, 1 << 20)])
def test_perplexity_matches_reference_model(spark, monkeypatch, order, bytes_per_group):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_GROUP", bytes_per_group)
    training = {
        1: [corpus.generate_text(n, 60, vocabulary=200) for n in range(40)],
        2: ["a b a", ""],
    }
    held_out = [
        corpus.generate_text("new", 80, vocabulary=300),
        training[1][0],
        "a b a b a b",
        "x",
        "",
    ]
    schema = pa.schema({"model": pa.int64(), "text": pa.string()})
    rows = [(model, text) for model, texts in training.items() for text in texts]
    models = kneser_ney.train(corpus.make_frame(spark, schema, rows), order)
    eval_df = corpus.make_frame(
        spark, schema, [(m, text) for m in (1, 2, 3) for text in held_out] * 2
    )
    scores = kneser_ney.score(
        eval_df.selectExpr("struct(*) AS subject", "text"), models
    ).collect()
    reference_models = {
        model: ReferenceNgramModel(texts, order) for model, texts in training.items()
    }
    assert len(scores) == 15
    for (model, text), n_words, perplexity, repetition in scores:
        ngrams = reference_models[1].ngrams(text)
        assert n_words == len(text.split())
        assert repetition == pytest.approx(1 - len(set(ngrams)) / len(ngrams))
        if model in reference_models:
            assert perplexity == pytest.approx(
                reference_models[model].perplexity(text), rel=1e-4
            )
        else:
            assert perplexity is None


@pytest.mark.parametrize("order", [1, 4])
def test_multiple_passes_and_sharding_frequent_words_preserve_perplexity(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "NGRAMS_PER_SHARD", 60)
    monkeypatch.setattr(kneser_ney, "WORDS_PER_PASS", 1_000)
    texts = [corpus.generate_text(n, 60, vocabulary=50) for n in range(40)]
    schema = pa.schema({"model": pa.int64(), "text": pa.string()})
    models = kneser_ney.train(
        corpus.make_frame(spark, schema, [(1, t) for t in texts[:25]]), order
    )
    eval_df = corpus.make_frame(spark, schema, [(1, text) for text in texts[20:]])
    scores = kneser_ney.score(
        eval_df.selectExpr("struct(*) AS subject", "text"), models
    ).collect()
    reference_model = ReferenceNgramModel(texts[:25], order)
    assert models.n_parts.max() > 1
    assert {row.subject.text: row.perplexity for row in scores} == pytest.approx(
        {text: reference_model.perplexity(text) for text in texts[20:]}, rel=1e-4
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [corpus.generate_text(n, 60, vocabulary=50) for n in range(20)], 3
    )
    for context in [("<s>", "<s>"), ("w1", "w2"), ("never", "w1")]:
        seen_mass = sum(
            model.probability((*context, word)) for word in model.followers[()]
        )
        unseen_mass = kneser_ney.UNSEEN_VOCAB_SIZE * model.probability(
            (*context, "never")
        )
        assert seen_mass + unseen_mass == pytest.approx(1)
