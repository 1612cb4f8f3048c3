"""Incremental ingestion of timetable uploads and their revisions."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.functions.lessons import Headers
from opsflow.operators.timetable_files import (
    TIMETABLE_KEYS,
    TimetableFiles,
    current_versions,
    with_doc_name,
)
from opsflow.operators.timetables import IMPORT_COLUMNS, DEFAULT_YEAR
from opsflow.parallel import run_concurrently
from opsflow.sinks.changes import ChangeLog
from opsflow.sinks.tables import BatchLog
from opsflow.streaming.runner import IncrementalJob

UPLOAD_SCHEMA = "path string, site_id bigint, modified_at timestamp_ntz"
REJECTS_SCHEMA = f"{UPLOAD_SCHEMA}, reason string, detail string"
LESSONS_SCHEMA = ", ".join(
    [
        UPLOAD_SCHEMA,
        "doc_name string, seq bigint",
        *(f"{name} string" for name in IMPORT_COLUMNS),
    ]
)


class CurrentTimetables(IncrementalJob):
    """Maintain the latest valid upload of each timetable. A rejected revision never replaces it."""

    source, arrival_order = "timetable_files", "modified_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        year: int = DEFAULT_YEAR,
        headers: Headers | None = None,
    ):
        super().__init__(spark, output)
        self.year, self.headers = year, headers
        self.lessons = ChangeLog(
            spark, f"{output}/lessons", LESSONS_SCHEMA, TIMETABLE_KEYS, current_versions
        )
        self.rejects = BatchLog(spark, f"{output}/rejects", REJECTS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        uploads = TimetableFiles(batch, headers=self.headers)
        run_concurrently(
            self.spark,
            lambda: self.lessons.add(with_doc_name(uploads.lessons(self.year))),
            lambda: self.rejects.add(uploads.rejects(), batch_id),
        )

    def result(self) -> DataFrame:
        return self.lessons.read().select(
            *TIMETABLE_KEYS, "seq", "path", *IMPORT_COLUMNS
        )
