"""Validation, lesson extraction and revision diffs for uploaded Word timetables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.lessons import Headers
from opsflow.functions.text import base_name, strip
from opsflow.operators.ordering import NearestNonNull, prefix_scan
from opsflow.operators.relational import skew_join
from opsflow.operators.timetables import IMPORT_COLUMNS, DEFAULT_YEAR, Timetables
from opsflow.sources.office import read_document_tables, repartition_small_scan

UPLOAD_KEYS = ["path", "site_id", "modified_at"]
TIMETABLE_KEYS = ["site_id", "doc_name"]
IS_DOCX = "path LIKE '%.docx'"
LESSON_KEYS = [
    "course_name",
    "teacher",
    "affiliation",
    "start_text",
    "end_text",
    "location",
]


def _decode_documents(files: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    documents = repartition_small_scan(
        files.filter(IS_DOCX).select(*UPLOAD_KEYS, "content")
    )
    if paths is not None:
        documents = documents.join(paths, "path", "left_semi")
    return read_document_tables(documents)


def extract_table_rows(files: DataFrame) -> DataFrame:
    """Extract all top-level table rows from readable documents, stripping whitespace from cells."""
    rows = _decode_documents(files).filter("table_no > 0")
    return rows.select(
        "path", "table_no", "row_no", F.transform("cells", strip).alias("cells")
    )


class TimetableFiles:
    """Uploaded files, decoded once and validated independently so a bad file cannot affect others.

    If `paths` is given, documents not listed in it are excluded before decoding.
    """

    def __init__(
        self,
        files: DataFrame,
        paths: DataFrame | None = None,
        headers: Headers | None = None,
    ):
        self._skipped = files.filter(f"NOT {IS_DOCX}").select(*UPLOAD_KEYS)
        # `fault` is constant within a file, so it can be propagated as part of the key.
        decoded = _decode_documents(files, paths).fillna({"fault": ""})
        self._timetables = Timetables(
            decoded, [*UPLOAD_KEYS, "fault"], checkpoint=True, headers=headers
        )

    def statuses(self) -> DataFrame:
        """Return each file's status: `converted`, `skipped`, `unreadable` or a rejection reason."""
        processed = self._timetables.verdicts().selectExpr(
            *UPLOAD_KEYS,
            "IF(fault = '', coalesce(reason, 'converted'), 'unreadable') AS status",
            "IF(reason IS NULL, n_rows, 0) AS n_rows",
            "IF(fault = '', detail, fault) AS detail",
        )
        skipped = self._skipped.selectExpr(
            "*", "'skipped' AS status", "0L AS n_rows", "'not named .docx' AS detail"
        )
        return processed.unionByName(skipped)

    def rejects(self) -> DataFrame:
        """Return the `.docx` files that failed to convert, with the reason."""
        failed = self.statuses().filter("status NOT IN ('converted', 'skipped')")
        return failed.selectExpr(*UPLOAD_KEYS, "status AS reason", "detail")

    def faults(self) -> DataFrame:
        """Return all errors for each file that failed to convert, so they can be fixed together."""
        return self._timetables.faults().selectExpr(
            "path",
            "IF(fault = '', reason, 'unreadable') AS reason",
            *(
                "table_no",
                "row_no",
                "column_name",
                "site_id",
                "n_cells",
                "n_header_cells",
            ),
            "IF(fault = '', detail, fault) AS detail",
        )

    def lessons(self, year: int = DEFAULT_YEAR) -> DataFrame:
        """Return the lesson rows to import from the converted files."""
        return self._timetables.lessons(year).select(
            *UPLOAD_KEYS, "seq", *IMPORT_COLUMNS
        )


def with_doc_name(uploads: DataFrame) -> DataFrame:
    """Add `doc_name`. Uploads with the same site and name are versions of the same timetable."""
    return uploads.withColumn("doc_name", base_name("path"))


def current_versions(lessons: DataFrame) -> DataFrame:
    """Return the deduplicated lessons from the latest upload of each timetable."""
    latest_uploads = lessons.groupBy(*TIMETABLE_KEYS).agg(
        F.max(F.struct("modified_at", "path")).alias("upload")
    )
    current_lessons = skew_join(
        lessons, latest_uploads.select("site_id", "upload.*"), UPLOAD_KEYS, "left_semi"
    )
    return current_lessons.distinct()


def diff_revisions(files: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return lessons whose count changed between consecutive converted uploads of a timetable."""
    doc_names = with_doc_name(files.select(*UPLOAD_KEYS))
    revised_docs = doc_names.groupBy(*TIMETABLE_KEYS).count().filter("count > 1")
    uploads = TimetableFiles(
        files, paths=skew_join(doc_names, revised_docs, TIMETABLE_KEYS, "left_semi")
    )
    converted = with_doc_name(
        uploads.statuses().filter("status = 'converted'").select(*UPLOAD_KEYS)
    )
    revisions = prefix_scan(
        converted,
        TIMETABLE_KEYS,
        ["modified_at", "path"],
        previous_path=NearestNonNull(F.col("path")),
    ).filter("previous_path IS NOT NULL")
    # Weight a revision's lessons +1 and the previous version's -1, so the sum is the net change.
    version_signs = revisions.selectExpr(
        "path",
        "previous_path",
        "stack(2, path, 1, previous_path, -1) AS (version, sign)",
    )
    lessons = uploads.lessons(year).selectExpr("path AS version", *LESSON_KEYS)
    return (
        skew_join(lessons, version_signs, ["version"])
        .groupBy("path", *LESSON_KEYS, "previous_path")
        .agg(F.sum("sign").alias("n_change"))
        .filter("n_change != 0")
    )
