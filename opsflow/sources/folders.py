"""Read landing directories into DataFrames with the same columns as the file tables.

Files are listed and read on the executors. Unlike Spark's built-in file source, this does not
skip files that are empty, old, or prefixed with `_` or `.`.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow import filesystem
from opsflow.formats.blobs import BlobStore
from opsflow.functions.text import base_name, create_literal_map
from opsflow.operators.relational import get_partition_count
from opsflow.scratch import materialize
from opsflow.sources.office import flat_map_files
from opsflow.sources.tables import read_parquet

# The site ID comes from an ancestor directory such as site-7. Other files default to site 0.
SITE_FOLDER_PATTERN = r"(?s).*/site-([0-9]+)/"
DEFAULT_SITE_ID = 0
# Published schedules are named by date; any other workbook is treated as a ledger.
PUBLISHED_FILE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})课程表.*\.xlsx\z"
# Office creates a lock file with this prefix next to an open workbook.
LOCK_PREFIX = "~$"


def read_files(
    spark: SparkSession, path: str, table: str, input_format: str | None = None
) -> DataFrame:
    """Read `log_files`, `timetable_files` or `schedule_files` in `parquet` or `folder` format.

    If `input_format` is omitted, paths ending in `.parquet` are read as tables, others as directories.
    """
    if input_format not in (None, "parquet", "folder"):
        raise ValueError(f"The input format is parquet or folder, not {input_format}.")
    if input_format == "parquet" or (
        not input_format and path.rstrip("/").endswith(".parquet")
    ):
        return read_parquet(spark, path, table)
    files = read_folder(spark, path)
    return _label_schedules(files) if table == "schedule_files" else files


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under `folder`, with its relative path.

    Files deleted after listing have empty content.
    """
    folders = {"": folder}
    files = with_content(list_files(spark, folders), folders).drop("folder")
    return files.withColumn("content", F.coalesce("content", F.lit(b"")))


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the `folder` name, relative `path`, `site_id` and `modified_at` of all files in `folders`.

    The traversal is breadth-first, with one Spark job listing each directory level in parallel.
    """
    for folder in folders.values():
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"There is no folder {folder}.")
    roots = create_literal_map(
        {name: filesystem.qualify_path(spark, path) for name, path in folders.items()}
    )
    pending_dirs = spark.sql("SELECT '' AS path").select(
        "path", F.explode(roots).alias("folder", "root")
    )
    levels = []
    while True:
        entries = flat_map_files(
            pending_dirs.selectExpr(
                "folder", "root", "root AS store", "path AS subfolder"
            ),
            lambda root, subfolder: BlobStore(root).entries(subfolder),
            ["store", "subfolder"],
            "path string, is_folder boolean, nanos bigint",
        )
        levels.append(materialize(entries))
        pending_dirs = levels[-1].filter("is_folder")
        if pending_dirs.isEmpty():
            break
        pending_dirs = pending_dirs.repartition(spark.sparkContext.defaultParallelism)
    site_id = F.regexp_extract(
        F.concat_ws("/", "root", "path"), SITE_FOLDER_PATTERN, 1
    ).try_cast("bigint")
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.select(
        "folder",
        "path",
        F.coalesce(site_id, F.lit(DEFAULT_SITE_ID)).alias("site_id"),
        F.timestamp_micros(F.expr("nanos DIV 1000"))
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )


def with_content(files: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Add a `content` column to the output of `list_files`; null for files deleted since listing.

    It is an ordinary column, so downstream path filters are pushed down and excluded files are not read.
    """
    spark = files.sparkSession
    roots = {
        name: filesystem.qualify_path(spark, path) for name, path in folders.items()
    }

    @F.arrow_udf("binary")
    def read_content(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        stores = {name: BlobStore(root) for name, root in roots.items()}
        for names, paths in batches:
            for name, path in zip(names.to_pylist(), paths.to_pylist(), strict=True):
                try:
                    yield pa.array([stores[name].read(path)], pa.binary())
                except FileNotFoundError:
                    yield pa.nulls(1, pa.binary())

    repartitioned_files = files.repartition(
        get_partition_count(files), "folder", "path"
    )
    return repartitioned_files.withColumn("content", read_content("folder", "path"))


def _label_schedules(files: DataFrame) -> DataFrame:
    name = base_name("path")
    return files.filter(
        name.endswith(".xlsx") & ~name.startswith(LOCK_PREFIX)
    ).withColumns(
        {
            "source": F.when(name.rlike(PUBLISHED_FILE_PATTERN), "published").otherwise(
                "ledger"
            ),
            "day": F.regexp_extract(name, PUBLISHED_FILE_PATTERN, 1).try_cast("date"),
        }
    )
