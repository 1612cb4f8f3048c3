"""Jobs that convert Word timetables, or their extracted rows, to tables and import workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.lessons import Headers
from opsflow.functions.text import base_name
from opsflow.operators.timetable_files import TimetableFiles
from opsflow.operators.timetables import (
    DOCUMENT_KEYS,
    IMPORT_COLUMNS,
    DEFAULT_YEAR,
    Timetables,
    enrich_lessons,
    with_lesson_years,
)
from opsflow.sinks.tables import write_table, write_tables
from opsflow.sinks.workbooks import read_workbooks, workbook_name, write_workbooks
from opsflow.sources.folders import read_files
from opsflow.sources.tables import read_parquet

TYPED_COLUMNS = ("start_ts", "end_ts", "day_defaulted")


def convert_timetables(
    spark: SparkSession,
    timetable_files: str,
    output: str,
    year: int = DEFAULT_YEAR,
    headers: Headers | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Convert each Word timetable to an import workbook, quarantining documents that fail.

    `timetable_files` is a directory of documents or a table of files. Overwrites `rejects`,
    `lessons` and `workbook_index`. `workbooks` mirrors the source directory structure, so documents
    with the same name never collide. `headers` provides site-specific headers for any column.
    """
    files = read_files(spark, timetable_files, "timetable_files", input_format)
    timetables = TimetableFiles(files, headers=headers)
    file_name = workbook_name(F.regexp_replace(base_name("path"), r"\.docx\z", ""))
    workbook_rows = timetables.lessons(year).select(
        "path", "seq", "site_id", file_name.alias("file_name"), *IMPORT_COLUMNS
    )
    lessons = write_tables(output, lessons=workbook_rows, rejects=timetables.rejects())[
        "lessons"
    ]
    folders = F.regexp_extract_all("path", F.lit("([^/]*)/"))
    write_workbooks(lessons, ["path"], folders, output)
    return lessons


def quarantine_timetables(
    spark: SparkSession, doc_rows: str, output: str, headers: Headers | None = None
) -> DataFrame:
    """Validate extracted timetables and overwrite `rejects` with each invalid one's first error."""
    timetables = Timetables(read_parquet(spark, doc_rows, "doc_rows"), headers=headers)
    return write_table(timetables.rejects(), f"{output}/rejects")


def normalize_timetables(
    spark: SparkSession,
    doc_rows: str,
    output: str,
    year: int = DEFAULT_YEAR,
    headers: Headers | None = None,
) -> DataFrame:
    """Normalize extracted table rows into lessons. Overwrites `timetable` and `rejects`."""
    rows = read_parquet(spark, doc_rows, "doc_rows")
    timetables = Timetables(rows, headers=headers)
    timetables.checkpoint_with_summaries()
    lessons = timetables.lessons(year).select(
        *DOCUMENT_KEYS, "seq", *IMPORT_COLUMNS, *TYPED_COLUMNS
    )
    return write_tables(output, timetable=lessons, rejects=timetables.rejects())[
        "timetable"
    ]


def date_timetables(
    spark: SparkSession,
    doc_rows: str,
    output: str,
    first_year: int = DEFAULT_YEAR,
    headers: Headers | None = None,
) -> DataFrame:
    """Convert extracted table rows to lessons, handling the December-to-January year rollover.

    Every document starts in `first_year`. Overwrites `timetable` and `rejects`.
    """
    rows = read_parquet(spark, doc_rows, "doc_rows")
    timetables = Timetables(rows, checkpoint=True, headers=headers)
    rows_with_year = with_lesson_years(timetables.role_cells(), first_year)
    lessons = enrich_lessons(rows_with_year, F.col("lesson_year")).select(
        *DOCUMENT_KEYS, "seq", "lesson_year", *IMPORT_COLUMNS, *TYPED_COLUMNS
    )
    return write_tables(output, timetable=lessons, rejects=timetables.rejects())[
        "timetable"
    ]


def export_timetables(
    spark: SparkSession,
    doc_rows: str,
    output: str,
    year: int = DEFAULT_YEAR,
    headers: Headers | None = None,
) -> DataFrame:
    """Write one import workbook per extracted timetable and return the workbook contents.

    Overwrites the outputs of `normalize_timetables`, `workbook_index`, and the files in
    `workbooks/site-<site_id>`.
    """
    lessons = normalize_timetables(spark, doc_rows, output, year, headers)
    workbook_rows = lessons.withColumn("file_name", workbook_name("doc_id"))
    index = write_workbooks(
        workbook_rows, DOCUMENT_KEYS, F.expr("array('site-' || site_id)"), output
    )
    return read_workbooks(index, output).select(
        *DOCUMENT_KEYS, "row_no", "file_name", "sheet", "cells"
    )
