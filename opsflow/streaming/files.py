"""Incremental ingestion of files of any type from watched folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from opsflow.sinks.tables import BatchLog
from opsflow.sources.tables import FILES_SCHEMA
from opsflow.streaming.runner import IncrementalJob, start_file_stream

KIND = """CASE WHEN endswith(path, '.xlsx') THEN 'workbook'
               WHEN endswith(path, '.docx') THEN 'document' ELSE 'other' END"""


class FileIngest(IncrementalJob):
    """Store each new file once, unparsed, as a row for downstream file jobs."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            f"folder string, {FILES_SCHEMA}, kind string, n_bytes bigint, sha256 string"
        )
        self.files = BatchLog(spark, f"{output}/files", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        files_with_metadata = batch.selectExpr(
            "*",
            f"{KIND} AS kind",
            "bigint(length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
        )
        self.files.add(files_with_metadata, batch_id)

    def result(self) -> DataFrame:
        return self.files.read().select("folder", "path", "kind", "n_bytes", "sha256")


def gather_files(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest new files under the named `folders` into the `files` table.

    No file is skipped because of its name, size or age. If the trigger interval `every` is set,
    the folders are polled continuously.
    """
    job = FileIngest(spark, output)
    start_file_stream(job, folders, every).awaitTermination()
    return job.result()
