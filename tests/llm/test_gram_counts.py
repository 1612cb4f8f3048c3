"""Test that n-gram counting bounds array sizes and maps every repeated n-gram back to its line."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from opsflow.llm import gram_counts
from opsflow.llm.gram_counts import GramCounter
from opsflow.llm.lines import dedup_lines
from opsflow.scratch import Workspace
from tests.llm import corpus
from tests.llm.test_lines import brute_force
from tests.support import assert_rows


@pytest.fixture
def small_arrays(monkeypatch):
    """Lower limits so a few thousand n-grams yield several tasks, buckets, blocks and hot keys."""
    sizes = {"GRAMS_PER_TASK": 2000, "GRAMS_PER_BUCKET": 200, "GRAMS_PER_BLOCK": 200}
    for name, size in {**sizes, "SAMPLE_ONE_IN": 4}.items():
        monkeypatch.setattr(gram_counts, name, size)


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        n
        for child in range(children.size())
        for n in get_shuffle_row_counts(children.apply(child))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_does_not_shuffle_one_row_per_word(spark, monkeypatch):
    original_store, counts = Workspace.store, []

    def measure_and_store(workspace, df):
        df.collect()
        counts.extend(get_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", measure_and_store)
    monkeypatch.setattr("opsflow.scratch.TINY_TABLE_BYTES", 0)
    lines = [" ".join(f"w{line}x{word}" for word in range(100)) for line in range(300)]
    docs_df = corpus.make_documents(
        spark, list(enumerate([*lines, f"{lines[7]} edited"]))
    )
    assert_rows(dedup_lines(docs_df).filter("n_removed > 0").select("doc_id"), [(300,)])
    assert 300 <= max(counts) < 1_000


def test_gram_in_every_line_does_not_skew_buckets(spark, small_arrays):
    random = Random(0)
    gram_pool = [random.getrandbits(gram_counts.HASH_BITS) for _ in range(8_000)]
    rows = [
        (random.getrandbits(63), 5, [1, *random.choices(gram_pool, k=4)])
        for _ in range(2_000)
    ]
    lines_df = spark.createDataFrame(rows, "id long, n_words int, grams array<long>")
    counter = GramCounter(n_lines=2_000, n_grams=10_000, most_grams=5, n_parts=1)
    grams_df = counter.numbered(lines_df).select(
        "line_no", F.explode("grams").alias("gram")
    )
    buckets_df = counter.buckets(grams_df, counter.hot_grams(lines_df, F.col("grams")))
    sizes = [len(row.records) for row in buckets_df.collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 400

    counts = Counter(gram for _, _, grams in rows for gram in grams)
    expected = [
        (line_id, sum(counts[gram] > 1 for gram in grams)) for line_id, _, grams in rows
    ]
    assert_rows(
        counter.repeated(lines_df, buckets_df, 128).select("id", F.size("ranks")),
        expected,
    )


@pytest.mark.parametrize("crowd_size", [4, 128])
def test_finds_all_matches_with_many_buckets_and_hot_grams(
    spark, small_arrays, crowd_size
):
    random, lines = Random(crowd_size), []
    passage = [f"p{n}" for n in range(16)]
    vocabulary = [f"o{n}" for n in range(30)]
    for _ in range(70):
        words = (
            random.choices(vocabulary, k=random.randrange(12)) * random.randint(1, 2)
            + passage
        )
        for n_edits in (random.randrange(3), len(words) // 5 + random.randrange(2)):
            for _ in range(n_edits):
                index = random.randrange(len(words))
                words[index : index + 1] = random.choice(
                    [[], ["x"], [words[index], "y"]]
                )
            lines.append(" ".join(words))
    rows = list(enumerate(lines))
    expected = list(brute_force(rows, 0.8))
    assert 20 < sum(row[3] for row in expected) < 120
    deduped_df = dedup_lines(corpus.make_documents(spark, rows), crowd_size=crowd_size)
    assert_rows(deduped_df.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_preserves_session_settings(spark):
    docs_df = corpus.make_documents(spark, [(1, "one line of just six words")])
    keys = GramCounter(1, 1, 1, 1).settings(docs_df)
    original_settings = {key: spark.conf.get(key, None) for key in keys}
    dedup_lines(docs_df)
    assert {key: spark.conf.get(key, None) for key in keys} == original_settings
