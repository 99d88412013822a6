"""Order-preserving probability calibration using exact isotonic regression.

The calibration is the decreasing step function of p0 that best fits the labels. It is fitted with the
pool adjacent violators algorithm (PAVA), whose result does not depend on the merge order. Short runs
of adjacent points are therefore pooled in parallel, and the results are merged in ever longer runs.

Each step has a distinct positive rate, and few fractions have small denominators, so n scores yield
at most about n^(2/3) steps, and about n^(1/3) in practice. Merge tasks only receive these pooled steps.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.operators.evaluation import has_valid_loss
from tabgrove.operators.grouping import (
    null_safe_group_key,
    skew_safe_left_join,
    with_rank,
)
from tabgrove.runtime import materialize_to_parquet

# Distinct p0 values per run in the first pass, and the merge fan-in of each later pass.
RUN_POINTS = 100_000
RUNS_JOINED = 32

# Steps are bucketed into equal-width ranges of p0, so a score is only compared with nearby steps.
_RANGES = 256


def fit_isotonic_calibration(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a step function per group, returning each step's minimum `p0`, score count `n` and `positives`.

    The positive rate `positives / n` decreases from step to step. Normalized scores without a label of
    0 or 1 or without a valid p0 are ignored, and a group with no valid scores has no steps.
    """
    points = (
        scores.where(has_valid_loss())
        .groupBy(*by, "p0")
        .agg(
            F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positives")
        )
    )
    ranked = with_rank(points, by, ["p0"], "_rank", "_size")
    max_group_size = ranked.agg(F.max("_size")).first()[0] or 0
    steps, run_size = ranked.drop("_size"), RUN_POINTS
    while True:
        runs = steps.withColumn("_run", F.expr(f"_rank div {run_size}")).groupBy(
            *by, "_run"
        )
        steps = runs.applyInArrow(_pool_adjacent_violators, steps.schema)
        if run_size >= max_group_size:
            return materialize_to_parquet(steps.drop("_rank"), "corrections")
        run_size *= RUNS_JOINED


def apply_calibration(
    scores: DataFrame, steps: DataFrame, by: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Add `calibrated_p1` and `learned_from`, the number of scores the group's calibration was fitted on.

    Each score uses the last step that starts at or below its p0, falling back to the first step.
    `calibrated_p1` is null if p0 is invalid or the group has no steps. `key` identifies each score
    and is used to salt the join.
    """
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("p0")
    intervals = steps.withColumn("_group", null_safe_group_key(by)).select(
        "_group",
        F.when(F.row_number().over(ordered_window) > 1, F.col("p0"))
        .otherwise(0.0)
        .alias("start"),
        F.lead("p0", default=1.0).over(ordered_window).alias("end"),
        (F.col("positives") / F.col("n")).alias("p1"),
        F.sum("n").over(group_window).alias("learned_from"),
    )
    bucketed_steps = (
        intervals.withColumn(
            "_range", F.explode(F.sequence(_p0_bucket("start"), _p0_bucket("end")))
        )
        .groupBy("_group", "learned_from", "_range")
        .agg(F.sort_array(F.collect_list(F.struct("start", "p1"))).alias("_steps"))
    )
    bucketed_scores = scores.withColumns(
        {"_group": null_safe_group_key(by), "_range": _p0_bucket("p0")}
    )
    candidate_steps = F.filter("_steps", lambda step: step.start <= F.col("p0"))
    output_cols = {
        "learned_from": F.coalesce("learned_from", F.lit(0)),
        "calibrated_p1": F.try_element_at(candidate_steps, F.lit(-1)).p1,
    }
    joined = skew_safe_left_join(
        bucketed_scores.drop(*output_cols), bucketed_steps, ["_group", "_range"], key
    )
    return joined.withColumns(output_cols).drop("_group", "_range", "_steps")


def _p0_bucket(p0: str) -> Column:
    """Return the bucket index of `p0`. Null maps to bucket 0 so the row still joins to its group's count."""
    return F.floor(F.coalesce(p0, F.lit(0.0)) * _RANGES)


def _pool_adjacent_violators(run: pa.Table) -> pa.Table:
    """Merge adjacent steps until positive rates strictly decrease. Rates are compared as exact fractions."""
    run = run.drop_columns("_run").sort_by("_rank")
    pooled = []
    for start_index, (n, positives) in enumerate(
        zip(run["n"].to_pylist(), run["positives"].to_pylist())
    ):
        while pooled and pooled[-1][2] * n <= positives * pooled[-1][1]:
            start_index, prev_n, prev_positives = pooled.pop()
            n = n + prev_n
            positives = positives + prev_positives
        pooled.append((start_index, n, positives))
    start_indices, counts, positives = map(pa.array, zip(*pooled))
    steps = run.take(start_indices).drop_columns(["n", "positives"])
    return steps.append_column("n", counts).append_column("positives", positives)
