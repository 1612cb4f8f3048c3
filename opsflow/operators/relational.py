"""Relational helpers that preserve parallelism under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **also: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus any per-key aggregates given in `also`.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in also
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("newest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .select(*keys, "newest.*", *also)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` with `lookup`, tolerating skewed join keys in `rows`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream step relies on the join's partitioning. A `lookup` that was just
    aggregated on `keys` breaks the first condition. Adding a hash of the keys to the join keys
    satisfies both. A side that turns out to be small is still broadcast.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Equal keys hash alike only if they have one type. Cast {mismatched_keys} first."
        )
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn("key_hash", key_hash)
    right = lookup.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def filter_non_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null `keys`, in preparation for joining `rows` with its own aggregate.

    Catalyst would infer the same filter from the join, but for one side only. The two plans would
    then differ and be computed separately instead of reusing the shuffle exchange.
    """
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected column's expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def get_partition_count(rows: DataFrame) -> int:
    """Return a partition count for stages whose cost is not proportional to input size in bytes.

    An explicit count stops AQE from coalescing the partitions of a small but expensive input.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
