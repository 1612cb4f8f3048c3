"""Resample sources to target mixture weights using entropy balancing.

Among all per-document sampling rates that meet each source's token target and respect the cap on
copies, those closest to a uniform rate in relative entropy are exponentially tilted:

    rate = min(cap, uniform rate * exp(source dual variable * document size))

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Tilting meets the targets with the
least change per document, so long documents are dropped first when a source is downsampled and
repeated first when it is upsampled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.documents import flatten_row_struct
from opsflow.operators.ordering import PrefixSum, prefix_scan
from opsflow.operators.relational import skew_join
from opsflow.scratch import Workspace

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
BLOCKS_PER_MAGNITUDE = 256


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add `rate`, `copies`, and the per-source `source_size` and `target` to every row of `docs`.

    `docs` has `doc_id`, `source` and `size` (a token count from any tokenizer), and is read three
    times. `weights` has `source` and `weight`. The token budget, `volume` times the corpus size, is
    allocated to sources by weight. Each target is capped at `max_copies` times the source's size,
    and the excess is redistributed among the other sources.

    `copies` is the sampling rate rounded up or down so that each source is within half a document
    of its target. The result is deterministic for a given `seed`.

    Null is treated as a separate source, and sources without a weight are not sampled. A null size
    is treated as 0, and documents of size 0 are not sampled. Duplicate rows are counted separately
    and may get different copy counts.
    """
    workspace = Workspace(docs.sparkSession, "mix")
    keyed_docs = docs.select(
        _source_join_key(),
        F.expr("coalesce(bigint(size), 0) AS size"),
        F.struct("*").alias("row"),
    )
    size_counts = workspace.store(keyed_docs.groupBy("origin", "size").count())
    summed_weights = weights.groupBy(_source_join_key()).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = workspace.store(
        size_counts.groupBy("origin")
        .agg(F.expr("sum(size * count) AS source_size"))
        .join(summed_weights, "origin", "left")
        .fillna({"weight": 0.0})
    )
    rate = _sampling_rate(min(volume, max_copies), max_copies)
    targets = _init_dual_bounds(
        _compute_token_targets(sources, volume, max_copies), volume, max_copies
    )
    duals = _solve_duals(workspace, size_counts, targets, rate, max_copies)
    workspace.release(size_counts, sources)
    mixed = _round_rates(
        skew_join(keyed_docs, duals, ["origin"]).withColumn("rate", rate), seed
    )
    return flatten_row_struct(
        mixed,
        **{name: F.col(name) for name in ("source_size", "target", "rate", "copies")},
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a one-based `copy_no`."""
    return mixed.filter("copies > 0").withColumn(
        "copy_no", F.expr("explode(sequence(1L, copies))")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_token_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_copies)
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * tokens_per_weight > cap
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(F.col("weight") * tokens_per_weight, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        tokens_per_weight = max(
            tokens_per_weight, (volume * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_rate(uniform_rate: float, max_copies: int) -> Column:
    """Build the exponentially tilted sampling rate expression.

    Targets at zero or at the cap are handled separately, as they correspond to an infinite dual.
    """
    return (
        F.when(F.expr("size = 0 OR target = 0"), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(
            F.least(uniform_rate * F.expr("exp(dual * size)"), F.lit(float(max_copies)))
        )
    )


def _init_dual_bounds(targets: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Initialize each dual to 0, with `low` and `high` bounds derived for documents of size 1."""
    uniform_rate = F.lit(float(min(volume, max_copies)))
    target_ratio = F.try_divide("target", uniform_rate * F.col("source_size"))
    return targets.select(
        "*",
        F.lit(0.0).alias("next_dual"),
        F.least(F.ln(target_ratio), F.lit(0.0)).alias("low"),
        F.ln(F.try_divide(F.lit(max_copies), uniform_rate)).alias("high"),
    )


def _solve_duals(
    workspace: Workspace,
    cells: DataFrame,
    state: DataFrame,
    rate: Column,
    max_copies: int,
) -> DataFrame:
    """Solve for each source's dual variable using Newton's method.

    Returns each source's `dual` and `whole`, its token count with all rates rounded down.

    Rates depend only on source and size, so each iteration aggregates `cells`, the document counts
    by source and size. The gradient is the sampled token count minus the target, and the Hessian is
    diagonal. Steps are taken on the log token count, which is nearly linear, and fall back to
    bisection if they would leave the bracket.
    """
    source_cols = ["origin", "source_size", "target"]
    for step in range(MAX_NEWTON_STEPS):
        current_duals = state.selectExpr(
            *source_cols, "low", "high", "next_dual AS dual"
        )
        totals = (
            skew_join(cells, current_duals, ["origin"])
            .withColumn("rate", rate)
            .groupBy(*current_duals.columns)
            .agg(
                F.expr("sum(rate * size * count) AS taken"),
                F.expr(
                    f"sum(IF(rate < {max_copies}, rate * size * size * count, 0)) AS hessian"
                ),
                F.expr("sum(floor(rate) * size * count) AS whole"),
            )
        )
        next_state = totals.selectExpr(
            *source_cols,
            "dual",
            "whole",
            f"abs(taken - target) <= {TOLERANCE} * target AS settled",
            "IF(taken < target, dual, low) AS low",
            "IF(taken > target, dual, high) AS high",
            "dual + (ln(target) - ln(taken)) * try_divide(taken, hessian) AS newton",
        ).withColumn(
            "next_dual",
            F.expr(
                """CASE WHEN settled THEN dual WHEN newton > low AND newton < high THEN newton
                ELSE (low + high) / 2 END"""
            ),
        )
        prev_state = state
        state = workspace.store(next_state)
        if step:
            workspace.release(prev_state)
        if state.filter("NOT settled").isEmpty():
            return state.select(*source_cols, "dual", "whole")
    raise ArithmeticError(f"The rates have not settled after {MAX_NEWTON_STEPS} steps.")


def _round_rates(docs: DataFrame, seed: int) -> DataFrame:
    """Round sampling rates to integer copy counts so that each source meets its token target.

    Documents are ordered by a uniform random draw minus the fractional part of their rate, then
    rounded up in that order until the target is met. The sort key is scaled up with size, so the
    cutoff falls among small documents. The running total is computed in blocks to distribute large
    sources across tasks.
    """
    random_draw = F.expr(
        f"pmod(xxhash64(row.doc_id, size, {seed}), {1 << 40}) / {1 << 40}"
    )
    fraction = F.expr("rate - floor(rate)")
    with_running_total = prefix_scan(
        docs.withColumn(
            "place", (random_draw - fraction) * F.pow(F.col("size") + 1, 2)
        ),
        ["origin"],
        ["place"],
        F.floor(F.asinh("place") * BLOCKS_PER_MAGNITUDE),
        ahead=PrefixSum(F.when(fraction > 0, F.col("size")).otherwise(0)),
    )
    should_round_up = (fraction > 0) & F.expr("whole + ahead + size / 2 <= target")
    return with_running_total.withColumn(
        "copies", F.floor("rate") + should_round_up.cast("long")
    )
