"""Incremental jobs for log workbook ingestion and login counts."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from opsflow.functions.times import truncate_to_hour
from opsflow.operators.log_files import STATUSES, LogFiles
from opsflow.parallel import run_concurrently
from opsflow.sinks.changes import ChangeLog, KeyedTable, Keys
from opsflow.sinks.tables import BatchLog, get_partition_values
from opsflow.streaming.runner import IncrementalJob

FILE_STATUS_SCHEMA = (
    "path string, site_id bigint, status string, n_rows bigint, detail string"
)
LOG_ROWS_SCHEMA = "path string, row_no bigint, site_id bigint, header array<string>, cells array<string>"
ENTRY_SCHEMA = (
    "site_id bigint, user_name string, log_id bigint, n_copies bigint, batch_id bigint"
)
DAILY_COUNTS_SCHEMA = (
    "site_id bigint, log_date date, user_name string, n_logins bigint, n_entries bigint, "
    "last_landed_at timestamp_ntz"
)
HOURLY_COUNTS_SCHEMA = "site_id bigint, hour_start timestamp_ntz, n_logins bigint, n_entries bigint, n_users bigint"


class LogIngest(IncrementalJob):
    """Ingest each new log workbook exactly once, recording invalid files instead of failing."""

    source, arrival_order = "log_files", "modified_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.file_status = BatchLog(spark, f"{output}/file_status", FILE_STATUS_SCHEMA)
        self.log_rows = BatchLog(spark, f"{output}/log_rows", LOG_ROWS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        logs = LogFiles(batch, checkpoint=True)
        run_concurrently(
            self.spark,
            lambda: self.log_rows.add(logs.rows(), batch_id),
            lambda: self.file_status.add(logs.statuses(), batch_id),
        )

    def result(self) -> DataFrame:
        """Return each site's file counts by status and its total row count."""
        files = self.file_status.read().select("site_id", "status")
        rows = self.log_rows.read().select("site_id")
        status_counts = (
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in STATUSES
        )
        return (
            files.unionByName(rows, allowMissingColumns=True)
            .groupBy("site_id")
            .agg(*status_counts, F.expr("count_if(status IS NULL) AS n_rows"))
        )


class _EntryCounter(IncrementalJob):
    """Base job that recomputes counts for the `keys` affected by a batch, from all their entries.

    Entries are persisted because a duplicate may arrive in any later batch. Each is stored with
    its batch ID, which distinguishes such a duplicate from a retried batch.
    """

    source, arrival_order = "login_log", "landed_at"
    keys: ClassVar[list[str]]
    time_key: ClassVar[str]
    entry_schema: ClassVar[str]
    count_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.entries = ChangeLog(
            spark, f"{output}/entries", self.entry_schema, self.keys, self._distinct
        )
        self.counts = KeyedTable(
            spark, f"{output}/counts", self.count_schema, self.keys, one_row_each=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = self._counted_rows(batch).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        entries = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
        _, affected_keys = run_concurrently(
            self.spark,
            lambda: self.entries.add(entries),
            lambda: Keys.of(self.keys, rows),
        )
        self.counts.replace(self._count(self._entries_of(affected_keys)), affected_keys)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _entries_of(self, affected_keys: Keys) -> DataFrame:
        """Read all rows for the last batch's keys, flagging one row per entry as `is_first`."""
        # Filter on the batch's dates as literals to keep all other dates out of the join's shuffle.
        date_sql = f"date({self.time_key})"
        days = get_partition_values(
            affected_keys.rows.selectExpr(f"string({date_sql}) AS day"), "day"
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
        entries = self.entries.read(affected_keys, just_added=True).filter(
            f"{date_sql} IN ({date_literals})"
        )
        return entries.withColumn(
            "is_first", F.row_number().over(self._same_entry(entries)) == 1
        )

    def _distinct(self, entries: DataFrame) -> DataFrame:
        """Deduplicate rows. Unlike `distinct`, this keeps an entry's rows in the same partition."""
        entry_window = self._same_entry(entries)
        is_duplicate = F.row_number().over(entry_window) > F.rank().over(entry_window)
        return (
            entries.withColumn("is_repeat", is_duplicate)
            .filter("NOT is_repeat")
            .drop("is_repeat")
        )

    def _same_entry(self, entries: DataFrame) -> WindowSpec:
        """Return an ordered window per entry. Steps over this window share a shuffle and a sort."""
        entry_keys = list(dict.fromkeys([*self.keys, "user_name", "log_id"]))
        return Window.partitionBy(*entry_keys).orderBy(
            *sorted(entries.drop(*entry_keys).columns)
        )

    @abstractmethod
    def _counted_rows(self, batch: DataFrame) -> DataFrame:
        """Select the rows to count and the columns needed to aggregate them."""

    @abstractmethod
    def _count(self, entries: DataFrame) -> DataFrame:
        """Aggregate counts per key, given all entries for those keys."""


def _entry_counts() -> list[Column]:
    n_entries = F.count(F.when(F.col("is_first"), F.col("log_id")))
    return [F.sum("n_copies").alias("n_logins"), n_entries.alias("n_entries")]


class DailyLoginCounts(_EntryCounter):
    """Maintain login counts per site, day and user. Late rows count toward their `log_date`."""

    keys, time_key = ["site_id", "log_date", "user_name"], "log_date"
    entry_schema, count_schema = (
        f"{ENTRY_SCHEMA}, landed_at timestamp_ntz, log_date date",
        DAILY_COUNTS_SCHEMA,
    )

    def _counted_rows(self, batch: DataFrame) -> DataFrame:
        return batch.filter("user_name IS NOT NULL").select(
            *self.keys, "log_id", "landed_at"
        )

    def _count(self, entries: DataFrame) -> DataFrame:
        last_landed_at = F.max("landed_at").alias("last_landed_at")
        return entries.groupBy(*self.keys).agg(*_entry_counts(), last_landed_at)


class HourlyLogins(_EntryCounter):
    """Maintain login, entry and distinct user counts per site and hour, in terminal clock time."""

    keys, time_key = ["site_id", "hour_start"], "hour_start"
    entry_schema, count_schema = (
        f"{ENTRY_SCHEMA}, hour_start timestamp_ntz",
        HOURLY_COUNTS_SCHEMA,
    )

    def _counted_rows(self, batch: DataFrame) -> DataFrame:
        hour = truncate_to_hour(F.col("logged_at")).alias("hour_start")
        return batch.filter("logged_at IS NOT NULL").select(
            "site_id", hour, "user_name", "log_id"
        )

    def _count(self, entries: DataFrame) -> DataFrame:
        counts_per_user = entries.groupBy(*self.keys, "user_name").agg(*_entry_counts())
        return counts_per_user.groupBy(*self.keys).agg(
            F.sum("n_logins").alias("n_logins"),
            F.sum("n_entries").alias("n_entries"),
            F.count("user_name").alias("n_users"),
        )
