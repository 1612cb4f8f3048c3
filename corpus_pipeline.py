"""Pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. Every stage
except the last preserves the `documents` schema. Null ids, languages and sources are treated as
regular values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm.contamination import drop_contaminated
from opsflow.llm.documents import flatten_row_struct
from opsflow.llm.lines import dedup_lines
from opsflow.llm.mixing import explode_copies
from opsflow.llm.quality import drop_low_quality
from opsflow.llm.queries import read_corpus_table, trusted_documents, weighted_mix
from opsflow.llm.simhash import drop_near_duplicates
from opsflow.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the perplexity classifier, including null and empty ones."""
    return drop_low_quality(docs, trusted_documents(docs, sf_dir))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = dedup_lines(docs.select("doc_id", "text", row_struct))
    filtered = deduped.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return flatten_row_struct(
        filtered, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates, based on SimHash fingerprints."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its `copy_no`, `size` and `rate`."""
    return explode_copies(weighted_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    workspace = Workspace(spark, "pipeline")
    docs = source = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        if previous_docs is not source:
            workspace.release(previous_docs)
    return docs
