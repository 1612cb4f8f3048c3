"""Row numbers, running totals and lag/lead lookups without sorting a whole key in one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsflow.operators.relational import filter_non_null_keys, skew_join
from opsflow.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in these low bits.
POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by `order`. With no keys, number rows globally.

    Rows are sorted across range partitions, and only partition sizes are collected to the driver.
    Checkpointing fixes the sampled range boundaries, so they cannot change on a task retry.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).select(
            "*",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(POSITION_MASK).alias("position"),
        )
    )
    sizes = dict(sorted_df.groupBy("part").count().collect())
    starts = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[part]"
    )
    numbered = sorted_df.withColumn(
        output_col, partition_start + F.col("position")
    ).drop("part", "position")
    if not keys:
        return numbered
    offsets = numbered.groupBy(*keys).agg((F.min(output_col) - 1).alias("rows_before"))
    row_number = F.col(output_col) - F.col("rows_before")
    return (
        skew_join(numbered, offsets, keys)
        .withColumn(output_col, row_number)
        .drop("rows_before")
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str], including_current: bool = False
) -> WindowSpec:
    """Return a window over a key's preceding rows. Use only when rows per key are bounded."""
    frame_end = Window.currentRow if including_current else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


@dataclass(frozen=True)
class PrefixSum:
    """A `prefix_scan` aggregate: the sum of `value` over preceding rows, or 0 for the first row."""

    value: Column

    def summarize(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def fold(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.coalesce(
            F.sum(value).over(preceding_rows_window(keys, order)), F.lit(0)
        )

    def combine(self, within_block: Column, other_blocks: Column) -> Column:
        return within_block + other_blocks


@dataclass(frozen=True)
class NearestNonNull:
    """A `prefix_scan` aggregate: the previous non-null `value`, or the next if `later` is set."""

    value: Column
    later: bool = False

    def summarize(self, order: Sequence[str]) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def fold(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        sort_order = [F.desc(name) for name in order] if self.later else order
        return F.last(value, ignorenulls=True).over(
            preceding_rows_window(keys, sort_order)
        )

    def combine(self, within_block: Column, other_blocks: Column) -> Column:
        return F.coalesce(within_block, other_blocks)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **aggregates: PrefixSum | NearestNonNull,
) -> DataFrame:
    """Add aggregates over each key's preceding or following rows in `order`. Keys must be non-null.

    Each key's rows are split into consecutive blocks. One window runs within each block, and
    another over one summary row per block. `block` must be non-decreasing in `order`. If omitted,
    the blocks are range partitions, which adapt to any distribution but require a checkpoint.
    """
    if block is None:
        range_partitioned = df.repartitionByRange(*keys, *order)
        with_block = materialize(
            range_partitioned.withColumn("block", F.spark_partition_id())
        )
    else:
        with_block = filter_non_null_keys(
            df.withColumn("block", block), [*keys, "block"]
        )
    block_keys = [*keys, "block"]
    block_summaries = with_block.groupBy(*block_keys).agg(
        *(agg.summarize(order).alias(name) for name, agg in aggregates.items())
    )
    block_prefixes = block_summaries.withColumns(
        {
            name: agg.fold(F.col(name), keys, ["block"])
            for name, agg in aggregates.items()
        }
    )
    output_cols = {
        name: agg.combine(agg.fold(agg.value, block_keys, order), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        with_block.join(block_prefixes, block_keys)
        .withColumns(output_cols)
        .drop("block")
    )


def label_runs(intervals: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group (`start`, `end`) intervals into runs (gaps and islands), labelled by `run_start`.

    An interval continues a run if it starts at most `max_gap` after the latest preceding end.
    The window is partitioned only by `keys`, so callers should bound the rows per key, for
    example by pre-aggregating to one row per time slot.
    """
    max_previous_end = F.max("end").over(preceding_rows_window(keys, ["start"]))
    new_run_start = F.when(
        F.col("start") - max_previous_end <= max_gap, None
    ).otherwise(F.col("start"))
    filled_run_start = F.max("run_start").over(
        preceding_rows_window(keys, ["start"], including_current=True)
    )
    return intervals.withColumn("run_start", new_run_start).withColumn(
        "run_start", filled_run_start
    )
