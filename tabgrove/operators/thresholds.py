"""Decision threshold analysis: confusion counts, gain per scenario and threshold optimization.

A threshold selects the scores whose p0, the probability of class 0, is strictly below it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.functions import metrics
from tabgrove.functions.values import search_sorted, literal_array
from tabgrove.operators.evaluation import has_valid_loss
from tabgrove.operators.grouping import (
    get_best_within_tolerance,
    with_rank,
    with_running_totals,
)

# Greater than any probability, so it selects every valid score.
SELECT_ALL_THRESHOLD = 1.01

MCC_TOLERANCE = 1e-12


class Scenario(NamedTuple):
    """A decision threshold with its gain per true positive and cost per false positive."""

    scenario_id: int
    gain_true_positive: int | float
    cost_false_positive: int | float
    threshold: float


def collect_scenarios(scenarios_df: DataFrame) -> list[Scenario]:
    """Collect a scenario table to the driver. Scenarios are job parameters and do not grow with the data."""
    return [Scenario(*row) for row in scenarios_df.select(*Scenario._fields).collect()]


def cross_join_scenarios(
    summary_df: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Repeat each row of an aggregated table once per scenario, adding that scenario's columns."""
    return summary_df.select("*", F.inline(_scenarios_to_array(scenarios)))


def aggregate_scenario_gains(
    counts_df: DataFrame,
    scenarios: Sequence[Scenario],
    group_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `tp`, `fp` and `gain` for each group and scenario, along with the group totals of `sum_cols`.

    `counts_df` holds class counts by p0, rounded down to the scenario thresholds. Each bucket emits running
    totals only for the scenarios between it and the previous bucket, so the cost is O(buckets + output rows)
    rather than their product.
    """
    sorted_scenarios = sorted(scenarios, key=lambda scenario: scenario.threshold)
    bucket_index = search_sorted(
        "p0", [scenario.threshold for scenario in sorted_scenarios], inclusive=True
    )
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy("_passed")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket = F.col("_passed")
    tp = F.sum("positives").over(running_window)
    fp = F.sum("negatives").over(running_window)

    def scenario_range(start: Column, stop: Column, tp: Column, fp: Column) -> Column:
        return F.struct(
            start.alias("_first"), stop.alias("_stop"), tp.alias("tp"), fp.alias("fp")
        )

    preceding_range = scenario_range(
        F.lag(bucket, 1, 0).over(ordered_window),
        bucket,
        tp - F.col("positives"),
        fp - F.col("negatives"),
    )
    trailing_range = scenario_range(
        bucket,
        F.when(
            F.lead(bucket).over(ordered_window).isNull(), len(sorted_scenarios)
        ).otherwise(bucket),
        tp,
        fp,
    )
    scenarios_in_range = F.slice(
        _scenarios_to_array(sorted_scenarios),
        F.col("_first") + 1,
        F.col("_stop") - F.col("_first"),
    )
    return (
        counts_df.withColumn(
            "_passed", F.coalesce(bucket_index, F.lit(len(sorted_scenarios)))
        )
        .select(
            *group_cols,
            *(F.sum(name).over(group_window).alias(name) for name in sum_cols),
            F.array(preceding_range, trailing_range).alias("_both"),
        )
        .select(*group_cols, *sum_cols, F.inline("_both"))
        .select("*", F.inline(scenarios_in_range))
        .select(*group_cols, "scenario_id", *sum_cols, "tp", "fp", scenario_gain())
    )


def scenario_gain() -> Column:
    """Return the `gain` column, computed from a row's `tp`, `fp` and scenario columns."""
    return metrics.gain(F.col("gain_true_positive"), F.col("cost_false_positive"))


def floor_to_threshold(thresholds: Sequence[float]) -> Column:
    """Round p0 down to the nearest threshold. This does not change which rows each threshold selects."""
    edges = sorted(set(thresholds))
    lower_bounds = literal_array([float("-inf"), *edges], "double")
    return F.get(lower_bounds, search_sorted("p0", edges, inclusive=True))


def selected_count_aggs(threshold: Column) -> list[Column]:
    """Return aggregate expressions for `tp` and `fp` at `threshold`, over class counts by p0."""
    is_selected = F.col("p0") < threshold
    return [
        F.sum(F.when(is_selected, F.col(count_col)).otherwise(0)).alias(output_col)
        for count_col, output_col in (("positives", "tp"), ("negatives", "fp"))
    ]


def compute_gain_by_scenario(
    scores_df: DataFrame, scenarios: Sequence[Scenario], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `tp`, `fp` and `gain` for every scenario at its own threshold, in a single scan."""
    return aggregate_scenario_gains(
        _count_by_threshold_bucket(
            scores_df, group_cols, [scenario.threshold for scenario in scenarios]
        ),
        scenarios,
        group_cols,
    )


def compute_gain_by_threshold(
    scores_df: DataFrame, scenarios: Sequence[Scenario], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `tp`, `fp` and `gain` per scenario at every integer `threshold_pct` from 0 to 100."""
    curve_df = (
        _count_by_threshold_bucket(
            scores_df, group_cols, [pct / 100 for pct in range(101)]
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(*selected_count_aggs(F.col("threshold_pct") / 100))
    )
    return cross_join_scenarios(curve_df, scenarios).select(
        *group_cols, "scenario_id", "threshold_pct", "tp", "fp", scenario_gain()
    )


def compute_threshold_curve(
    scores_df: DataFrame, group_cols: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Return one row per distinct p0, with the confusion counts when it is used as the threshold.

    `positives` and `negatives` count the rows with exactly that p0. `copies` optionally names a
    frequency weight column: the number of rows each score represents.
    """
    counts_df = (
        scores_df.where(has_valid_loss())
        .groupBy(*group_cols, "p0")
        .agg(*metrics.class_count_aggregates(F.col("label"), copies))
    )
    return with_running_totals(
        counts_df, group_cols, ["p0"], ["positives", "negatives"]
    ).select(
        *group_cols,
        "p0",
        "positives",
        "negatives",
        F.col("positives_before").alias("tp"),
        F.col("negatives_before").alias("fp"),
        (F.col("positives_total") - F.col("positives_before")).alias("fn"),
        (F.col("negatives_total") - F.col("negatives_before")).alias("tn"),
    )


def find_max_gain_thresholds(
    scores_df: DataFrame,
    scenarios: Sequence[Scenario],
    group_cols: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Find the lowest threshold that maximizes gain for each scenario, over all possible cutoffs."""
    current_cutoff = F.struct(F.col("p0").alias("best_threshold"), "tp", "fp")
    select_all_cutoff = F.struct(
        F.lit(SELECT_ALL_THRESHOLD).alias("best_threshold"),
        (F.col("tp") + F.col("fn")).alias("tp"),
        (F.col("fp") + F.col("tn")).alias("fp"),
    )
    is_max_p0 = F.col("fn") + F.col("tn") == F.col("positives") + F.col("negatives")
    cutoffs = F.when(is_max_p0, F.array(current_cutoff, select_all_cutoff)).otherwise(
        F.array(current_cutoff)
    )

    candidates_df = _filter_convex_hull_cuts(
        compute_threshold_curve(scores_df, group_cols, copies).select(
            *group_cols, F.inline(cutoffs)
        ),
        group_cols,
    )
    gain = F.col("gain")
    best_cutoff = F.min_by(
        F.struct("best_threshold", "tp", "fp", gain), F.struct(-gain, "best_threshold")
    )
    return (
        cross_join_scenarios(candidates_df, scenarios)
        .withColumn("gain", scenario_gain())
        .groupBy(*group_cols, "scenario_id")
        .agg(best_cutoff.alias("best"))
        .select(*group_cols, "scenario_id", "best.*")
    )


def find_max_mcc_threshold(
    scores_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the lowest threshold that maximizes the Matthews correlation, over all possible cutoffs."""
    candidates_df = compute_threshold_curve(scores_df, group_cols).select(
        *group_cols,
        F.col("p0").alias("best_threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        metrics.mcc(),
    )
    return get_best_within_tolerance(
        candidates_df, group_cols, "mcc", MCC_TOLERANCE, ["best_threshold"]
    )


def area_under_roc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive has a lower p0 than a negative, ties counting half."""
    # Keep invalid scores as a null p0 with zero counts, so that every group appears in the output.
    is_valid = has_valid_loss()
    counts_df = scores_df.groupBy(
        *group_cols, F.when(is_valid, F.col("p0")).alias("p0")
    ).agg(*metrics.class_count_aggregates(F.when(is_valid, F.col("label"))))
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_before") + F.col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        with_running_totals(counts_df, group_cols, ["p0"], ["positives"])
        .groupBy(*group_cols)
        .agg(
            *metrics.rollup_aggregates("positives", "negatives"),
            F.count("p0").alias("distinct_scores"),
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )


def evaluate_top_fraction(
    scores_df: DataFrame, group_cols: Sequence[str], score_id_col: str, one_in: int
) -> DataFrame:
    """Select the 1/`one_in` of each group's scores with the lowest p0, and compute `tp`, `fp` and recall.

    The selection size is rounded up, ties are broken by the lowest `score_id_col`, and duplicates count once.
    """
    valid_df = (
        scores_df.where(F.col("p0").isNotNull())
        .select(*group_cols, score_id_col, "p0", "label")
        .distinct()
    )
    ranked_df = with_rank(valid_df, group_cols, ["p0", score_id_col], "rank", "n")
    is_selected = F.col("rank") * one_in < F.col("n")
    label = F.col("label")
    tp = F.count_if(is_selected & (label == 1))
    return ranked_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if(is_selected).alias("selected"),
        tp.alias("tp"),
        F.count_if(is_selected & (label == 0)).alias("fp"),
        F.max(F.when(is_selected, F.col("p0"))).alias("last_p0"),
        F.try_divide(tp, F.count_if(label == 1)).alias("caught"),
    )


def _count_by_threshold_bucket(
    scores_df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Count each class per p0 bucket between consecutive thresholds, with a separate bucket for invalid scores."""
    return scores_df.groupBy(
        *group_cols, floor_to_threshold(thresholds).alias("p0")
    ).agg(*metrics.class_count_aggregates(F.col("label")))


def _scenarios_to_array(scenarios: Sequence[Scenario]) -> Column:
    amounts = [
        amount
        for s in scenarios
        for amount in (s.gain_true_positive, s.cost_false_positive)
    ]
    amount_type = (
        "bigint" if all(isinstance(amount, int) for amount in amounts) else "double"
    )
    fields = f"scenario_id bigint, gain_true_positive {amount_type}, cost_false_positive {amount_type}, threshold double"
    return literal_array(
        (scenario._asdict() for scenario in scenarios), f"struct<{fields}>"
    )


def _filter_convex_hull_cuts(
    cutoffs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Prune the candidate cutoffs to convex hull vertices in (fp, tp) space.

    Gain is linear in (fp, tp), so the lowest threshold that maximizes it is a hull vertex. Hulls are
    computed per batch, which is safe because their vertices include those of the global hull.
    """

    def filter_hull_vertices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("fp", "tp", *group_cols)]
            points_by_group = defaultdict(list)
            for row_idx, (fp, tp, *group_key) in enumerate(zip(*columns)):
                points_by_group[tuple(group_key)].append((fp, tp, row_idx))
            chains = [
                chain
                for points in map(sorted, points_by_group.values())
                for chain in (points, points[::-1])
            ]
            yield batch.take(
                pa.array(
                    sorted(
                        {
                            row_idx
                            for chain in chains
                            for *_, row_idx in _half_hull(chain)
                        }
                    ),
                    pa.int64(),
                )
            )

    return cutoffs_df.mapInArrow(filter_hull_vertices, cutoffs_df.schema)


def _half_hull(points: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Return the lower or upper convex hull of sorted points, using Andrew's monotone chain algorithm."""
    hull = []
    for point in points:
        while len(hull) > 1:
            (x0, y0, _), (x1, y1, _) = hull[-2:]
            if (x1 - x0) * (point[1] - y0) > (y1 - y0) * (point[0] - x0):
                break
            hull.pop()
        hull.append(point)
    return hull
