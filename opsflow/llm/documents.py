"""Helpers for building document keys and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow.operators.relational import skew_join


def document_key() -> Column:
    """Build the `doc` key, a non-null struct of id and text hash that sorts by id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the `doc` key, `text` (with nulls replaced by empty strings) and `extra_columns`."""
    return docs.select(
        document_key(), F.coalesce("text", F.lit("")).alias("text"), *extra_columns
    )


def build_output_schema(rows: DataFrame, column: str, extra_ddl: str) -> StructType:
    """Build a task's output schema from one pass-through `column` of `rows` plus `extra_ddl`."""
    return StructType([rows.schema[column], *StructType.fromDDL(extra_ddl)])


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join `findings` on `doc`, nesting the columns of `docs` in a `row` struct."""
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return skew_join(rows, findings, ["doc"], how)


def flatten_row_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct. `extra_columns` replace same-named fields or are appended."""
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
