"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

FILES_SCHEMA = "path string, site_id bigint, modified_at timestamp_ntz, content binary"
DOC_ROWS_SCHEMA = (
    "doc_id string, table_no bigint, row_no bigint, cells array<string>, site_id bigint"
)
RESPONSE_SCHEMA = "http_status int, body string, fetched_at timestamp_ntz"

SCHEMAS = {
    "login_log": (
        "log_id bigint, user_name string, action string, log_date date, site_id bigint, "
        "logged_at timestamp_ntz, terminal string, note string, landed_at timestamp_ntz"
    ),
    "log_files": FILES_SCHEMA,
    "timetable_files": FILES_SCHEMA,
    "doc_rows": DOC_ROWS_SCHEMA,
    "winter_doc_rows": DOC_ROWS_SCHEMA,
    "room_registry": "site_id bigint, room bigint, address string, denied boolean",
    "site_days": "site_id bigint, day date, published_ok boolean, ledger_ok boolean",
    "bookings": (
        "booking_id bigint, site_id bigint, day date, source string, row_no bigint, "
        "class_id string, published boolean, location string, landed_at timestamp_ntz"
    ),
    "schedule_files": f"{FILES_SCHEMA}, source string, day date",
    "command_acks": (
        "ack_id bigint, site_id bigint, day date, room bigint, v string, ok boolean, "
        "response string, acked_at timestamp_ntz"
    ),
    "video_lookups": f"fetch_id bigint, video_key string, {RESPONSE_SCHEMA}",
    "comment_pages": f"fetch_id bigint, video_id bigint, page_no bigint, {RESPONSE_SCHEMA}",
    "reply_pages": (
        f"fetch_id bigint, video_id bigint, root_rpid bigint, page_no bigint, {RESPONSE_SCHEMA}"
    ),
}
# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "3650000d"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def get_table_paths(data_dir: str, *tables: str) -> list[str]:
    """Return each table's path, `<data_dir>/<table>.parquet`, which may be a file or directory."""
    return [f"{data_dir}/{table}.parquet" for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from `data_dir`."""
    return read_parquet(spark, *get_table_paths(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_parquet(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` with the schema of `table`, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
