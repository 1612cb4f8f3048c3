"""Bucket 64-bit fingerprints by bit mask, splitting large buckets into tiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace

SLICE_SIZE = 512
SAMPLES_PER_SLICE = 16


def to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return bits - (1 << 64) if bits >> 63 else bits


def assign_tiles(
    workspace: Workspace, fingerprints: DataFrame, masks: Sequence[int], slice_size: int
) -> DataFrame:
    """Assign distinct `fingerprint`s to tiles so any two that match under a mask share a `tile`.

    A bucket contains the fingerprints that match under one mask and usually maps to one tile. A hot
    bucket is split into slices of about `slice_size`, with one tile per pair of slices, so no task
    processes the whole bucket and every pair of members is still covered. Bucket sizes are
    estimated from a sample, which affects only load balancing. The tile id modulo the number of
    masks is the index of the tile's mask.
    """
    mask_array = F.array(*(F.lit(to_signed_long(mask)).cast("long") for mask in masks))
    members = fingerprints.select(
        "fingerprint", F.posexplode(mask_array).alias("mask_no", "mask")
    )
    members = members.withColumn(
        "bucket", F.expr("xxhash64(mask_no, fingerprint & mask)")
    )
    sample_modulus = max(1, slice_size // SAMPLES_PER_SLICE)
    hot_buckets = workspace.store(
        members.filter(f"pmod(hash(fingerprint), {sample_modulus}) = 0")
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * sample_modulus / slice_size).alias("n_slices"))
        .filter("n_slices > 1")
    )
    return (
        skew_join(members, hot_buckets, ["bucket"], "left")
        .fillna({"n_slices": 1})
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), n_slices)"))
        .withColumn("other", F.expr("explode(sequence(0L, n_slices - 1))"))
        .withColumn(
            "tile", F.expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .selectExpr(
            f"shiftrightunsigned(tile, 16) * {len(masks)} + mask_no AS tile",
            "fingerprint",
        )
    )
