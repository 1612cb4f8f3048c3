"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is kept here outlives the loss of any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from opsflow import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TINY_TABLE_BYTES = 2 << 20
FILE_COUNT_THRESHOLD = 32


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode may fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="opsflow-")
    if not (checkpoint_dir or "").startswith(
        filesystem.qualify_path(spark, scratch_dir)
    ):
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so downstream steps do not recompute it."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


class Workspace:
    """A dedicated scratch directory for one computation's intermediate Parquet tables.

    Unlike a checkpoint, a table is compressed, supports column pruning and gives the optimizer
    accurate size statistics, so it is only broadcast when small.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, name)
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read it back to truncate its lineage.

        Very small tables are coalesced to one partition so Spark can aggregate and join them
        without a shuffle, which dominates the cost of iterating on a small state.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _eager_shuffle_cleanup(self._spark):
            rows.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(rows.schema).parquet(path)
        n_bytes, n_files = filesystem.get_disk_usage(self._spark, path)
        if n_bytes <= TINY_TABLE_BYTES:
            table = table.coalesce(1)
        self._paths[table] = path
        if n_bytes <= TINY_TABLE_BYTES and n_files > FILE_COUNT_THRESHOLD:
            uncompacted_table = table
            table = self.store(table)
            self.release(uncompacted_table)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            filesystem.delete_folder(self._spark, self._paths.pop(table))
