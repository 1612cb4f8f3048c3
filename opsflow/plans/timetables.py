"""Queries over Word timetables and their extracted table rows."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.jobs import timetables as jobs
from opsflow.models.column_roles import predict_column_roles
from opsflow.operators import lessons, timetable_files, timetables
from opsflow.operators.bookings import booked_rooms
from opsflow.operators.timetables import DOCUMENT_KEYS, DEFAULT_YEAR, Timetables
from opsflow.scratch import new_scratch_path
from opsflow.sources.tables import read_table, read_tables, get_table_paths
from opsflow.streaming.runner import replay
from opsflow.streaming.timetables import CurrentTimetables


def _load_timetables(spark: SparkSession, data_dir: str) -> Timetables:
    return Timetables(read_table(spark, data_dir, "doc_rows"))


def timetable_convert_job(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Convert each valid Word timetable to a workbook and return the lessons."""
    output_dir = new_scratch_path(spark, "timetable_convert_job")
    return jobs.convert_timetables(
        spark, *get_table_paths(data_dir, "timetable_files"), output_dir, year
    )


def docx_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables of all readable Word documents as ordered rows of cell text."""
    return timetable_files.extract_table_rows(
        read_table(spark, data_dir, "timetable_files")
    )


def timetable_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's conversion status and, on failure, the error to fix."""
    uploads = timetable_files.TimetableFiles(
        read_table(spark, data_dir, "timetable_files")
    )
    return uploads.statuses().drop("modified_at")


def timetable_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every validation error in rejected Word timetables, with its table, row or column."""
    return timetable_files.TimetableFiles(
        read_table(spark, data_dir, "timetable_files")
    ).faults()


def timetable_revision_diff(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the lessons added or removed by each timetable revision."""
    return timetable_files.diff_revisions(
        read_table(spark, data_dir, "timetable_files"), year
    )


def stream_timetable_upsert(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Replay uploads through the streaming upsert and return each timetable's current version."""
    job = CurrentTimetables(
        spark, new_scratch_path(spark, "stream_timetable_upsert"), year
    )
    return replay(job, read_table(spark, data_dir, job.source))


def timetable_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's tables into one numbered sequence of data rows."""
    return _load_timetables(spark, data_dir).data_rows()


def timetable_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its required column, if any."""
    return timetables.explode_headers(_load_timetables(spark, data_dir).headers())


def timetable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents that cannot be converted and return each with its first error."""
    output_dir = new_scratch_path(spark, "timetable_rejects")
    return jobs.quarantine_timetables(
        spark, *get_table_paths(data_dir, "doc_rows"), output_dir
    )


def timetable_dates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each lesson's date, forward-filling the month within each document."""
    lessons_df = _load_timetables(spark, data_dir).lessons(year)
    return lessons_df.select(
        *DOCUMENT_KEYS, "seq", "month_text", "day_text", "day_defaulted", "lesson_date"
    )


def timetable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lesson's course name, times and time source (explicit, inferred or default)."""
    lessons_df = _load_timetables(spark, data_dir).lessons()
    return lessons_df.select(
        *DOCUMENT_KEYS, "seq", "course_name", "start_clock", "end_clock", "time_source"
    )


def timetable_normalize(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write and return all accepted timetables in the eight-column schema, with typed times."""
    output_dir = new_scratch_path(spark, "timetable_normalize")
    return jobs.normalize_timetables(
        spark, *get_table_paths(data_dir, "doc_rows"), output_dir, year
    )


def timetable_year_rollover(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write and return the winter timetables, which start in `year` and roll over into the next."""
    output_dir = new_scratch_path(spark, "timetable_year_rollover")
    return jobs.date_timetables(
        spark, *get_table_paths(data_dir, "winter_doc_rows"), output_dir, year
    )


def timetable_workbook_export(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the import workbooks and read their rows back."""
    output_dir = new_scratch_path(spark, "timetable_workbook_export")
    return jobs.export_timetables(
        spark, *get_table_paths(data_dir, "doc_rows"), output_dir, year
    )


def timetable_quality(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count the imputed and invalid dates and times in each timetable."""
    return timetables.compute_quality_metrics(
        _load_timetables(spark, data_dir).lessons(year)
    )


def timetable_unknown_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognized headers as candidate aliases, by the documents they block."""
    return timetables.find_unknown_headers(_load_timetables(spark, data_dir).verdicts())


def timetable_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the role of each column in documents with unrecognized headers."""
    return predict_column_roles(_load_timetables(spark, data_dir).cells())


def timetable_clashes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find overlapping lessons that share a location or teacher."""
    return lessons.find_conflicts(_load_timetables(spark, data_dir).lessons(year))


def timetable_clash_groups(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Group timetables that are transitively linked by conflicts and must be rescheduled together."""
    extracted = Timetables(read_table(spark, data_dir, "doc_rows"), checkpoint=True)
    accepted_df = extracted.verdicts().filter("reason IS NULL").select(*DOCUMENT_KEYS)
    return lessons.find_conflict_groups(extracted.lessons(year), accepted_df)


def teacher_workload(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate each teacher's lessons and teaching time by site and month."""
    return lessons.compute_teacher_workload(
        _load_timetables(spark, data_dir).lessons(year)
    )


def timetable_ledger_gaps(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find scheduled rooms that are missing from the day's ledger and would not be switched on."""
    bookings, site_days = read_tables(spark, data_dir, "bookings", "site_days")
    lessons_df = _load_timetables(spark, data_dir).lessons(year)
    return lessons.find_ledger_gaps(lessons_df, booked_rooms(bookings), site_days)
