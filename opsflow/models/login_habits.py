"""Cluster accounts by their hourly activity profiles."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.operators.logins import ACCOUNT_KEYS, get_timestamped_entries
from opsflow.scratch import materialize

HOURS = range(24)
N_CLUSTERS = 4
# Each k-means run is initialized from four 6-hour buckets starting this many hours before midnight.
INITIAL_SPLIT_OFFSETS = (0, 2, 4)
MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-4
# Shares are summed as fixed-point integers so that results do not depend on task order.
FIXED_POINT_SCALE = 1_000_000


class Cluster(NamedTuple):
    n_accounts: int
    centre: list[float]


def build_hourly_profiles(log: DataFrame, min_entries: int = 10) -> DataFrame:
    """Build a `profile` of 24 hourly activity shares per account with at least `min_entries`."""
    profile_sql = "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / n_entries) AS profile"
    return (
        get_timestamped_entries(log, F.hour("logged_at").alias("hour"))
        .groupBy(*ACCOUNT_KEYS, "hour")
        .count()
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.sum("count").alias("n_entries"),
            F.expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
        )
        .filter(f"n_entries >= {min_entries}")
        .selectExpr(*ACCOUNT_KEYS, "n_entries", profile_sql)
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Assign each profile a k-means `cluster_no` from 0 to 3, ordered by centroid peak hour.

    MLlib's random initialization depends on partitioning and tends to merge the few night users
    into a morning cluster. Initializing from 6-hour buckets avoids both problems. Several runs
    share each pass over the profiles until the best one converges.
    """
    profiles = materialize(profiles)
    peak_hour = "array_position(profile, array_max(profile)) - 1"
    initial_cluster = F.expr(f"pmod({peak_hour} + cut, 24) div {24 // N_CLUSTERS}")
    runs = _update_centroids(
        profiles.withColumn("cut", F.explode(F.lit([*INITIAL_SPLIT_OFFSETS]))),
        initial_cluster,
    )
    if not runs:
        return profiles.selectExpr(*ACCOUNT_KEYS, "n_entries", "0L AS cluster_no")
    nearest = _nearest_centroid()
    for _ in range(MAX_ITERATIONS):
        prev_runs = runs
        runs = _update_centroids(_with_centroids(profiles, runs), nearest)
        offset, best_clusters = max(
            runs.items(), key=lambda run: _score_clustering(run[1])
        )
        if _score_clustering(best_clusters) <= _score_clustering(prev_runs[offset]) * (
            1 + CONVERGENCE_TOLERANCE
        ):
            break
    else:
        raise ArithmeticError(
            f"The clusters have not settled after {MAX_ITERATIONS} passes."
        )
    sorted_clusters = sorted(
        best_clusters, key=lambda cluster: cluster.centre.index(max(cluster.centre))
    )
    assigned = _with_centroids(profiles, {offset: sorted_clusters})
    return assigned.select(*ACCOUNT_KEYS, "n_entries", nearest.alias("cluster_no"))


def _with_centroids(
    profiles: DataFrame, runs: Mapping[int, list[Cluster]]
) -> DataFrame:
    """Replicate each profile per run, adding the run's offset (`cut`) and centroids (`centres`)."""
    run_centroids = [
        {"cut": offset, "centres": [cluster.centre for cluster in clusters]}
        for offset, clusters in runs.items()
    ]
    schema = "array<struct<cut: int, centres: array<array<double>>>>"
    return profiles.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(run_centroids)), schema))
    )


def _nearest_centroid() -> Column:
    """Return the index in `centres` nearest to `profile`, unrolled to allow Spark codegen."""
    distances = (
        " + ".join(
            f"pow(profile[{hour}] - get(centres, {n})[{hour}], 2)" for hour in HOURS
        )
        for n in range(N_CLUSTERS)
    )
    candidates = (
        f"({n} >= size(centres), {sql}, {n}L AS n)" for n, sql in enumerate(distances)
    )
    return F.expr(f"least({', '.join(candidates)}).n")


def _update_centroids(
    profiles: DataFrame, cluster_no: Column
) -> dict[int, list[Cluster]]:
    """Recompute each run's centroids, collecting only per-cluster aggregates to the driver."""
    sums = ", ".join(
        f"sum(bigint(profile[{hour}] * {FIXED_POINT_SCALE}))" for hour in HOURS
    )
    totals = profiles.groupBy("cut", cluster_no.alias("cluster_no")).agg(
        F.count("*"), F.expr(f"array({sums}) AS sums")
    )
    runs = {}
    for offset, _, n_accounts, hour_sums in sorted(totals.collect()):
        centroid = [total / n_accounts / FIXED_POINT_SCALE for total in hour_sums]
        runs.setdefault(offset, []).append(Cluster(n_accounts, centroid))
    return runs


def _score_clustering(clusters: list[Cluster]) -> float:
    """Return a constant minus the within-cluster sum of squares (higher is better)."""
    return sum(
        n_accounts * share**2 for n_accounts, centroid in clusters for share in centroid
    )
