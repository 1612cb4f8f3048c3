"""HyperLogLog aggregates for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
PRECISION = 14


def build_name_sketch(name_col: str) -> Column:
    """Aggregate a column's non-null strings into an HLL sketch.

    Values are hashed first because the sketch ignores empty strings, which are valid names here.
    """
    return F.hll_sketch_agg(
        F.when(F.col(name_col).isNotNull(), F.xxhash64(name_col)), PRECISION
    )


def estimate_distinct_names(sketch_col: str) -> Column:
    """Aggregate a column of HLL sketches into an estimated count of distinct names."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
