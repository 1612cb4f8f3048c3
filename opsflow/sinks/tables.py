"""Plain Parquet tables with idempotent writes."""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow import filesystem
from opsflow.parallel import run_concurrently

SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|\w+=|[_.]")


def with_safe_overwrite(
    writer: DataFrameWriter, spark: SparkSession, path: str
) -> DataFrameWriter:
    """Set `writer` to overwrite mode, raising if `path` contains anything other than Spark output."""
    for name in filesystem.children(spark, path):
        if not SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{path} holds {name}, which no job wrote. Write elsewhere."
            )
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    if partition_by:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = rows.write
    with_safe_overwrite(writer, rows.sparkSession, path).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to `<output_dir>/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def overwrite_day_partitions(
    output_dir: str, days: Sequence[date], **tables: DataFrame
) -> dict[str, DataFrame]:
    """Like `write_tables`, but overwrite and read back only the given `day` partitions."""
    spark = next(iter(tables.values())).sparkSession

    def overwrite_partitions(name: str) -> DataFrame:
        table = PartitionedTable(
            spark, f"{output_dir}/{name}", tables[name].schema, "day"
        )
        table.replace(tables[name], days)
        return table.read(days)

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(overwrite_partitions, name) for name in tables)
            ),
        )
    )


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as day or bucket."""
    return [value for (value,) in rows.select(column).distinct().collect()]


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by one date or integer `column`."""

    spark: SparkSession
    path: str
    schema: StructType | str
    column: str

    def stored(self, values: Iterable | None = None) -> set[str]:
        """Return the existing partition values as strings, optionally restricted to `values`."""
        name_parts = (
            name.partition("=") for name in filesystem.children(self.spark, self.path)
        )
        existing_values = {
            value for column, _, value in name_parts if column == self.column
        }
        return (
            existing_values
            if values is None
            else existing_values & set(map(str, values))
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read all partitions, or only those in `values` without listing files in the others."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        partition_paths = [self._folder(value) for value in sorted(self.stored(values))]
        reader = self.spark.read.schema(schema)
        if not partition_paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self.path)
            .parquet(*partition_paths)
            .selectExpr(*schema.names)
        )

    def replace(self, rows: DataFrame, values: Collection) -> None:
        """Overwrite the partitions in `values` with `rows`, leaving other partitions unchanged."""
        if not values:
            return
        existing_values = self.stored(values)
        written_values = self._overwrite(rows)
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for value in existing_values - written_values:
            empty_df = self.read([]).drop(self.column)
            empty_df.write.mode("overwrite").parquet(self._folder(value))

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.column}={value}"

    def _overwrite(self, rows: DataFrame) -> set[str]:
        observation = Observation()
        (
            rows.hint("rebalance", self.column)
            .observe(observation, F.collect_set(self.column).alias("values"))
            .write.partitionBy(self.column)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path)
        )
        return set(map(str, observation.get["values"]))


class BatchLog(PartitionedTable):
    """A table partitioned by `batch_id`, so replaying a batch does not duplicate rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, batch_id bigint", "batch_id")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for `batch_id` with `rows`."""
        rows.write.mode("overwrite").parquet(self._folder(str(batch_id)))
