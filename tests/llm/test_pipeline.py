"""Integration tests for the pipeline stages, and empty-input tests for each query."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from opsflow.llm import edit_groups
from tests.llm import corpus

QUERIES = [
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_stage_trains_on_all_trusted_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "drop_low_quality", lambda docs, trusted: trusted
    )
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "'text' AS text", "'en' AS lang"
    )
    labels = docs.filter("doc_id < 9000").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    trusted = corpus_pipeline.filter_quality(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in trusted) == list(range(9_000))


def test_line_dedup_stage_does_not_segment_clustered_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        edit_groups, "_pieces", lambda rows: pytest.fail("Lines were cut.")
    )
    docs = corpus.make_documents(
        spark, list(enumerate(corpus.make_cluster_with_outliers()))
    )
    deduped_rows = corpus_pipeline.remove_duplicate_lines(
        spark, docs, str(tmp_path)
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [0, 301]


def test_line_dedup_stage_recounts_only_ngrams_that_differ_within_cluster(
    spark, tmp_path, gram_rows
):
    docs = corpus.make_documents(
        spark, list(enumerate(corpus.make_cluster_with_outliers()))
    )
    deduped_rows = corpus_pipeline.remove_duplicate_lines(
        spark, docs, str(tmp_path)
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [0, 301]
    n_initial, n_recounted = gram_rows
    assert n_initial == 303 * 43 and n_recounted <= 303 * 4


def test_each_stage_removes_its_injected_bad_records(spark, tmp_path):
    benchmark_text = corpus.generate_text("item", 30)
    banner = corpus.generate_text("banner", 10)
    texts = {n: f"{banner}\n{corpus.generate_text(n, 150)}" for n in range(60)}
    rewrapped = corpus.generate_text(7, 150).split()
    texts |= {
        100: "### $$$ ".join(map(str, range(100))),
        101: None,
        102: texts[5],
        103: " ".join(rewrapped[:75]) + "\n" + " ".join(rewrapped[75:]),
        104: f"{corpus.generate_text(104, 100)} {benchmark_text}",
    }
    rows = [
        (n, text, "en", (None, "a", "b")[n % 3], text and len(text))
        for n, text in texts.items()
    ]
    labels = {"doc_id": range(40), "quality": [1] * 40, "toxic": [0] * 39 + [None]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [*rows, rows[9]])
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    remaining_bad_ids = [
        sorted(row.doc_id for row in output if row.doc_id >= 100)
        for output in stage_outputs
    ]
    assert remaining_bad_ids == [[102, 103, 104], [103, 104], [104], [], []]
    clean_rows, mixed_rows = stage_outputs[3:]
    assert sorted(row.doc_id for row in clean_rows) == list(range(60))
    assert [row.doc_id for row in clean_rows if banner in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in clean_rows)
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * (60 * 150 + 10), abs=3 * 80
    )
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)
