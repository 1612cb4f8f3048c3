"""Find the repeated n-grams in each line using only built-in Spark functions.

Every n-gram of every line is processed, and most are unique. Shuffling and sorting one row per
n-gram would cost far more than hashing it. Instead, each n-gram hash is packed with its line number
into a long, and these records are shuffled as arrays: first into n-gram buckets, where sorting
makes duplicates adjacent, and then, with singletons dropped, back into blocks of lines.

Tasks, buckets and blocks have a fixed target size, so their number scales with the input. Hot
n-grams that could skew a bucket are detected by sampling and routed directly to the blocks. Being
classified as hot only affects an n-gram's rank.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.operators.relational import compute_once, get_partition_count

HASH_BITS = 40
LEVEL_BITS = 9
RANK_BITS = LEVEL_BITS + HASH_BITS
LINE_INDEX_BITS = 63 - RANK_BITS
GRAMS_PER_TASK = 1 << 20
GRAMS_PER_BUCKET = 1 << 18
GRAMS_PER_BLOCK = 1 << 17
# An average block uses a quarter of the available line indices.
LINES_PER_BLOCK = 1 << LINE_INDEX_BITS - 2
SAMPLE_ONE_IN = 2048
SAMPLES_PER_LINE = 4
MIN_HOT_SAMPLES = 8
MAX_HOT_GRAMS = 1 << 20


def level(count: Column) -> Column:
    """Quantize a count on a log scale so that it fits in `LEVEL_BITS` bits."""
    return (8 * F.log2(count)).cast("long")


def rank(count: Column, gram: Column) -> Column:
    """Build an n-gram's sort key, rarest first. A single long sorts much faster than a struct."""
    return F.shiftleft(level(count), HASH_BITS).bitwiseOR(gram)


def short_hash(*values: Column | str) -> Column:
    """Hash `values` to `HASH_BITS` bits."""
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - HASH_BITS)


def low_bits(value: Column, n_bits: int) -> Column:
    """Return the `n_bits` least significant bits of a long."""
    return value.bitwiseAND((1 << n_bits) - 1)


@dataclass(frozen=True)
class GramCounter:
    """Counts n-grams across `n_lines` lines, with `n_grams` in total and up to `most_grams` each.

    The input is split into `n_parts` parts with similar n-gram counts, processed one at a time.
    """

    n_lines: int
    n_grams: int
    most_grams: int
    n_parts: int

    @property
    def _n_tasks(self) -> int:
        return self.n_grams // self.n_parts // GRAMS_PER_TASK + 1

    @property
    def _n_buckets(self) -> int:
        return self.n_grams // self.n_parts // GRAMS_PER_BUCKET + 1

    @property
    def _n_blocks(self) -> int:
        blocks_by_grams = self.n_grams // self.n_parts // GRAMS_PER_BLOCK
        return max(blocks_by_grams, self.n_lines // LINES_PER_BLOCK) + 1

    @property
    def _line_bits(self) -> int:
        return self._n_blocks.bit_length() + LINE_INDEX_BITS

    @property
    def _block(self) -> Column:
        return F.pmod(F.xxhash64("id"), self._n_blocks).alias("block")

    def settings(self, lines: DataFrame) -> dict[str, str]:
        """Return the Spark session config for computing `repeated`. It does not affect results."""
        return {
            # By default, Spark falls back to sort-based aggregation once a task has 128 groups.
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                GRAMS_PER_TASK
            ),
            "spark.sql.shuffle.partitions": str(
                max(get_partition_count(lines), self._n_tasks)
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * GRAMS_PER_TASK),
            # Without whole-stage codegen, Spark copies an array once per element.
            "spark.sql.codegen.wholeStage": "true",
        }

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Repartition `lines` evenly and add `line_no`, which packs a block and an index in it."""
        line_index = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
        line_index = F.when(line_index < 1 << LINE_INDEX_BITS, line_index).otherwise(
            F.raise_error("Ids must be unique.")
        )
        return (
            lines.select("*", self._block)
            .repartition(self._n_tasks, "block")
            .withColumn("line_no", F.shiftleft("block", LINE_INDEX_BITS) + line_index)
        )

    def hot_grams(self, lines: DataFrame, gram_list: Column) -> DataFrame | None:
        """Return each very frequent `gram` with its `hot_rank`, or None if there is only one bucket.

        Longer lines are more likely to be sampled, but every n-gram has the same overall sampling
        probability.
        """
        if self._n_buckets == 1:
            return None
        line_sample_rate = F.least(
            F.col("n_words") / (SAMPLES_PER_LINE * SAMPLE_ONE_IN), F.lit(1.0)
        )
        min_samples = max(
            MIN_HOT_SAMPLES, self.n_grams // (SAMPLE_ONE_IN * MAX_HOT_GRAMS)
        )
        return (
            lines.filter(short_hash("id") < line_sample_rate * (1 << HASH_BITS))
            .select("n_words", F.explode(gram_list).alias("gram"))
            .filter(F.rand(0) * line_sample_rate * SAMPLE_ONE_IN < 1)
            .groupBy("gram")
            .count()
            .filter(F.col("count") >= min_samples)
            .select(
                "gram",
                rank(F.col("count") * SAMPLE_ONE_IN, F.col("gram")).alias("hot_rank"),
            )
        )

    def buckets(self, grams: DataFrame, hot_grams: DataFrame | None) -> DataFrame:
        """Pack each `gram` and `line_no` into a record and collect sorted `records` per `bucket`.

        Each block's `hot_grams` go to a dedicated bucket with a negative id.
        """
        bucket = F.col("gram") % self._n_buckets
        key = F.shiftleft("gram", 63 - HASH_BITS)
        if hot_grams is not None:
            grams = grams.join(F.broadcast(hot_grams), "gram", "left")
            hot_bucket = -1 - F.shiftright("line_no", LINE_INDEX_BITS)
            bucket = F.when(F.isnull("hot_rank"), bucket).otherwise(hot_bucket)
            key = F.coalesce(F.shiftleft("hot_rank", LINE_INDEX_BITS), key)
        record = key.bitwiseAND(-1 << self._line_bits).bitwiseOR(F.col("line_no"))
        return _collect_sorted_records(
            grams.select(bucket.alias("bucket"), record.alias("record")), "bucket"
        )

    def repeated(
        self, lines: DataFrame, buckets: DataFrame, max_rare_count: int
    ) -> DataFrame:
        """For each line with repeated n-grams, return its `id`, `n_words` and their sorted `ranks`.

        Only the low `RANK_BITS` bits of a rank are meaningful. The rest are constant within a line.

        N-grams with the same count (at most `max_rare_count`) and the same first and last line are
        mapped to one hash. Near-duplicate lines then match on a few keys instead of every n-gram.
        """
        record, count = F.col("record"), F.col("count")
        line_bounds = (
            low_bits(endpoint, self._line_bits)
            for endpoint in (record, F.get("records", "last"))
        )
        key = record.bitwiseAND(-1 << self._line_bits)
        gram = F.when(count <= max_rare_count, short_hash(*line_bounds, count))
        count_rank = rank(count, gram.otherwise(short_hash("bucket", key)))
        is_hot = F.col("bucket") < 0
        gram_rank = F.when(is_hot, F.shiftright(key, LINE_INDEX_BITS)).otherwise(
            count_rank
        )
        line_prefix = F.shiftleft(low_bits(record, LINE_INDEX_BITS), RANK_BITS)
        ranked_records = (
            _explode_runs(
                buckets,
                self._line_bits,
                self.n_grams,
                lambda is_repeated: is_repeated | is_hot,
            )
            .select(
                gram_rank.alias("rank"),
                F.expr("slice(records, first + 1, count) AS run"),
            )
            .select("rank", F.explode("run").alias("record"))
            .select(
                F.shiftright(low_bits(record, self._line_bits), LINE_INDEX_BITS).alias(
                    "block"
                ),
                line_prefix.bitwiseOR(F.col("rank")).alias("record"),
            )
        )
        lines_by_block = lines.groupBy(self._block).agg(
            F.expr("sort_array(collect_list(struct(id, n_words))) AS seats")
        )
        blocks = _collect_sorted_records(ranked_records, "block").join(
            lines_by_block.hint("shuffle_hash"), "block"
        )
        line = F.get("seats", F.shiftright(record, RANK_BITS).cast("int"))
        return _explode_runs(
            blocks, RANK_BITS, self.most_grams, lambda _: F.lit(True)
        ).select(
            line["id"].alias("id"),
            line["n_words"].alias("n_words"),
            F.expr("slice(records, first + 1, count) AS ranks"),
        )


def _collect_sorted_records(rows: DataFrame, key: str) -> DataFrame:
    grouped = rows.groupBy(key).agg(F.collect_list("record").alias("unsorted"))
    return compute_once(grouped, records=F.sort_array("unsorted")).drop("unsorted")


def _explode_runs(
    rows: DataFrame,
    payload_bits: int,
    max_run_length: int,
    wanted: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per run of sorted `records` that differ only in their low `payload_bits` bits.

    Each row has the run's first `record`, its `first` and `last` indices, and its `count`. The
    `wanted` predicate filters runs, given a column that is true if the run has multiple records.
    The end of each run is found by binary search.
    """

    def in_run_sql(index: str) -> str:
        return f"shiftright(get(records, {index}), {payload_bits}) <=> shiftright(record, {payload_bits})"

    runs = rows.select("*", F.posexplode("records").alias("first", "record"))
    runs = runs.filter(
        wanted(F.expr(in_run_sql("first + 1"))) & ~F.expr(in_run_sql("first - 1"))
    )
    runs = _with_codegen_barrier(runs, "first AS last")
    for bit in reversed(range(min(30, max_run_length.bit_length()))):
        probe_index = f"last + {1 << bit}"
        runs = runs.withColumn(
            "last", F.expr(f"IF({in_run_sql(probe_index)}, {probe_index}, last)")
        )
    return _with_codegen_barrier(runs, "last - first + 1 AS count")


def _with_codegen_barrier(rows: DataFrame, column_expr: str) -> DataFrame:
    """Add a column and make codegen emit a separate method for the downstream operators.

    A single generated method for all operators would be too large for Java to compile.
    """
    return rows.selectExpr(f"inline(array(struct(*, {column_expr})))")
