"""Base classes and runners for incremental jobs, using live streams or archive replays."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import pairwise, zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsflow import filesystem
from opsflow.parallel import run_concurrently
from opsflow.scratch import materialize
from opsflow.sinks.tables import BatchLog
from opsflow.sources.folders import list_files, with_content
from opsflow.sources.tables import stream_parquet

REPLAY_BATCHES = 3


class IncrementalJob(ABC):
    """A job that incrementally updates the tables in one output folder from its `source` table."""

    source: ClassVar[str]
    arrival_order: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch. Must be idempotent, even when retried after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""


class MultiSourceJob(IncrementalJob):
    """A job that consumes `stream_tables`. `sources` maps each table to its arrival order column."""

    sources: ClassVar[Mapping[str, str]]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            *(F.count(table).alias(table) for table in self.sources)
        ).first()
        nonempty_tables = [table for table in self.sources if counts[table]]
        source_batches = {
            name: batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in nonempty_tables
        }
        if source_batches:
            self.take(source_batches, batch_id)

    @abstractmethod
    def take(self, source_batches: Mapping[str, DataFrame], batch_id: int) -> None:
        """Like `apply`, but with the batch split by source table. Empty tables are omitted."""


class SideInputs:
    """Use file metadata to detect changes to tables that a job reads in full."""

    def __init__(self, spark: SparkSession, *paths: str):
        self._spark = spark
        self._paths = paths
        self._seen = None

    @contextmanager
    def changed(self) -> Iterator[bool]:
        """Yield whether the tables changed since this block last succeeded (initially true)."""
        signatures = [
            filesystem.get_path_signature(self._spark, path) for path in self._paths
        ]
        yield signatures != self._seen
        self._seen = signatures


def stream_tables(
    spark: SparkSession,
    input_dirs: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Union the streams from each table's input directory, with one struct column per table."""
    streams = (
        stream_parquet(spark, input_dir, table, files_per_batch).select(
            F.struct("*").alias(table)
        )
        for table, input_dir in input_dirs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def _start(
    job: IncrementalJob,
    stream: DataFrame,
    process_batch: Callable,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{job.output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_stream(
    job: IncrementalJob, stream: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs `job` on `stream`, resuming from the job's checkpoint.

    With a `trigger_interval` such as "1 minute", the query keeps running. Otherwise it stops
    after processing all available data.
    """
    return _start(job, stream, job.apply, trigger_interval)


def start_file_stream(
    job: IncrementalJob, folders: Mapping[str, str], trigger_interval: str | None = None
) -> StreamingQuery:
    """Like `start_stream`, but for raw files that arrive under the named `folders`.

    Spark's file source skips empty files and names that start with `_` or `.`. Instead, each
    trigger lists the folders on the executors and processes the paths that no earlier batch has
    recorded in `<output>/seen_files`. A file must be fully written when it appears under its name.
    """
    seen_files = BatchLog(
        job.spark, f"{job.output}/seen_files", "folder string, path string"
    )

    def process_batch(_tick: DataFrame, batch_id: int) -> None:
        processed_files = seen_files.read().filter(F.col("batch_id") < batch_id)
        new_files = list_files(job.spark, folders).join(
            processed_files, ["folder", "path"], "left_anti"
        )
        files = materialize(with_content(new_files, folders)).filter(
            "content IS NOT NULL"
        )
        if not files.isEmpty():
            job.apply(files, batch_id)
            seen_files.add(files.select("folder", "path"), batch_id)

    rate_stream = (
        job.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return _start(job, rate_stream, process_batch, trigger_interval)


def split_by_arrival(
    rows: DataFrame, column: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split `rows` into consecutive batches of similar size by `column`, which must not be null."""
    if n_batches == 1:
        yield rows
        return
    percentiles = [i / n_batches for i in range(1, n_batches)]
    (boundary_strings,) = rows.select(
        F.percentile_approx(column, percentiles, 100).cast("array<string>")
    ).first()
    boundaries = [
        F.lit(value).cast(rows.schema[column].dataType)
        for value in boundary_strings or []
    ]
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch = (
            rows if lower_bound is None else rows.filter(F.col(column) > lower_bound)
        )
        yield (
            batch if upper_bound is None else batch.filter(F.col(column) <= upper_bound)
        )


def load_in_batches(
    job: IncrementalJob, archive: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a new job's tables from an archive, applying batches in arrival order."""
    for batch_id, batch in enumerate(
        split_by_arrival(archive, job.arrival_order, n_batches)
    ):
        job.apply(batch, batch_id)
    return job.result()


def replay(
    job: IncrementalJob, archive: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a new job's tables by writing an archive to `<output>/inbox` and streaming it.

    The query processes each batch and stops, then resumes from its checkpoint for the next.
    Live files can be written to the same directory afterwards.
    """
    input_dir = f"{job.output}/inbox"
    for batch in split_by_arrival(archive, job.arrival_order, n_batches):
        batch.write.mode("append").parquet(input_dir)
        start_stream(
            job, stream_parquet(job.spark, input_dir, job.source)
        ).awaitTermination()
    return job.result()


def replay_tables(
    job: MultiSourceJob, *archives: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Like `replay`, but with one archive for each of the job's `sources`, replayed together."""
    input_dirs = {table: f"{job.output}/inbox/{table}" for table in job.sources}
    splits = map(
        partial(split_by_arrival, n_batches=n_batches), archives, job.sources.values()
    )
    for batches in zip_longest(*splits):
        writes = [
            partial(batch.write.mode("append").parquet, input_dir)
            for batch, input_dir in zip(batches, input_dirs.values(), strict=True)
            if batch is not None
        ]
        run_concurrently(job.spark, *writes)
        start_stream(job, stream_tables(job.spark, input_dirs)).awaitTermination()
    return job.result()
