"""Append-only, merge-on-read tables that store each batch as a delta.

Each append creates a Parquet directory `changes=<first>-<last>`, which is visible once committed.
Committed data is never rewritten in place, so writes are atomic even if interrupted.
Every eight directories of the same tier are compacted into one, which keeps both write
amplification and the number of directories per read logarithmic.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow import filesystem
from opsflow.operators.relational import filter_non_null_keys, latest, skew_join
from opsflow.scratch import materialize

N_BUCKETS = 4096
# Filtering on more buckets than this would prune almost no data.
BUCKET_PRUNING_THRESHOLD = 512
FOLDED_AT_ONCE = 8
MAX_BROADCAST_KEYS = 100_000
CHANGE_FOLDER_PATTERN = re.compile(r"changes=(\d+)-(\d+)")


class Keys(NamedTuple):
    """The distinct keys affected by a batch, and their hash buckets."""

    rows: DataFrame
    buckets: list[int]

    @classmethod
    def of(cls, columns: Sequence[str], *tables: DataFrame) -> "Keys":
        """Build a key set from the distinct values of `columns` across `tables`."""
        keys_df = reduce(DataFrame.union, (table.select(*columns) for table in tables))
        keys_df = materialize(keys_df.distinct())
        n_keys, buckets = keys_df.agg(
            F.count("*"), F.collect_set(_hash_bucket(columns))
        ).first()
        return cls(
            F.broadcast(keys_df) if n_keys <= MAX_BROADCAST_KEYS else keys_df, buckets
        )

    def select(self, table: DataFrame) -> DataFrame:
        """Filter `table` to these keys with a left semi join."""
        return skew_join(table, self.rows, self.rows.columns, "left_semi")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(N_BUCKETS))


class ChangeLog:
    """A single-writer table that merges all appended rows with `combine` on read.

    `combine` must be idempotent: it may receive duplicate or already merged rows. Files are sorted
    by a hash of `keys`, so looking up a few keys skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._combine = combine
        self._schema = f"{schema}, bucket int"
        self._columns = StructType.fromDDL(schema).names

    def read(
        self,
        key_filter: Keys | None = None,
        incoming_df: DataFrame | None = None,
        just_added: bool = False,
    ) -> DataFrame:
        """Read the table, optionally restricted to `key_filter` and merged with `incoming_df`.

        Set `just_added` if `key_filter` holds the latest append's keys, so only older rows are joined.
        """
        spans = self._spans()
        rows = self._scan(spans[:-1] if just_added else spans)
        if key_filter and len(key_filter.buckets) <= BUCKET_PRUNING_THRESHOLD:
            rows = rows.filter(
                f"bucket IN ({', '.join(map(str, key_filter.buckets)) or 'NULL'})"
            )
        rows = (key_filter.select(rows) if key_filter else rows).drop("bucket")
        if just_added:
            rows = rows.unionByName(
                filter_non_null_keys(self._scan(spans[-1:]), self._keys).drop("bucket")
            )
        if incoming_df is not None:
            rows = rows.unionByName(incoming_df.selectExpr(*self._columns))
        return self._combine(rows).selectExpr(*self._columns)

    def add(self, rows: DataFrame) -> None:
        """Append `rows` atomically, compacting earlier deltas first if needed."""
        while len(recent_spans := self._spans()[-FOLDED_AT_ONCE:]) == FOLDED_AT_ONCE:
            if len(recent_spans[0]) > len(recent_spans[-1]):
                break
            self._write(
                self._combine(self._scan(recent_spans)),
                range(recent_spans[0].start, recent_spans[-1].stop),
            )
        self._write(rows, range(version := self.n_additions(), version + 1))

    def n_additions(self) -> int:
        """Return the number of committed appends."""
        return max((span.stop for span in self._spans()), default=0)

    def _spans(self) -> list[range]:
        """Return the version range of each active directory, oldest first."""
        matches = map(
            CHANGE_FOLDER_PATTERN.fullmatch,
            filesystem.children(self._spark, self._path),
        )
        stored_spans = [
            range(int(match[1]), int(match[2]) + 1) for match in matches if match
        ]
        active_spans = [range(0)]
        for span in sorted(stored_spans, key=lambda span: (span.start, -span.stop)):
            if span.start == active_spans[-1].stop and self._is_complete(span):
                active_spans.append(span)
        return active_spans[1:]

    def _folder(self, span: range) -> str:
        return f"{self._path}/changes={span[0]}-{span[-1]}"

    def _is_complete(self, span: range) -> bool:
        return filesystem.exists(self._spark, f"{self._folder(span)}/_SUCCESS")

    def _scan(self, spans: Sequence[range]) -> DataFrame:
        rows = self._spark.read.schema(self._schema).parquet(*map(self._folder, spans))
        return rows if spans else rows.limit(0)

    def _write(self, rows: DataFrame, span: range) -> None:
        (
            rows.selectExpr(*self._columns)
            .withColumn("bucket", _hash_bucket(self._keys))
            .sortWithinPartitions("bucket")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(self._folder(span), mode="overwrite")
        )


class KeyedTable:
    """An upsert table where a batch replaces all rows for its keys and leaves other keys unchanged.

    Set `one_row_each` if batches have exactly one row per key, to skip marker rows and the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        one_row_each: bool = False,
    ):
        self._keys = list(keys)
        self._one_row_each = one_row_each
        versioned_schema = f"{schema}, version bigint, is_mark boolean"
        self._log = ChangeLog(spark, path, versioned_schema, keys, self._newest)

    def read(self, key_filter: Keys | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to `key_filter`."""
        return (
            self._log.read(key_filter).filter("NOT is_mark").drop("version", "is_mark")
        )

    def replace(self, rows: DataFrame, keys: Keys) -> None:
        """Replace all rows for `keys` with `rows`. A key's marker is a tombstone if it has no rows."""
        rows = rows.withColumn("is_mark", F.lit(False))
        if not self._one_row_each:
            markers = keys.rows.withColumn("is_mark", F.lit(True))
            rows = rows.unionByName(markers, allowMissingColumns=True)
        if keys.buckets:
            self._log.add(
                rows.withColumn(
                    "version", F.lit(self._log.n_additions()).cast("bigint")
                )
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self._one_row_each:
            return latest(rows.filter("NOT is_mark"), self._keys, ["version"])
        latest_versions = (
            rows.filter("is_mark")
            .groupBy(*self._keys)
            .agg(F.max("version").alias("version"))
        )
        return skew_join(rows, latest_versions, [*self._keys, "version"], "left_semi")
