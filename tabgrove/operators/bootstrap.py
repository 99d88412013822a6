"""Bootstrap confidence intervals for the report metrics, computed in a single scan.

Resampling n rows with replacement only changes the row count in each confusion matrix cell and in
each narrow loss band. The scores are therefore aggregated once, and the resulting few hundred
counts are resampled. The cost of a resample does not depend on n.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabgrove.functions import metrics
from tabgrove.functions.probability import CONFUSION_CELLS, is_binary
from tabgrove.functions.values import DEFAULT_SEED
from tabgrove.operators.evaluation import has_valid_loss, score_log_loss, with_outcomes

_BANDS_PER_DOUBLING = 4
_MIN_LOSS = 1e-18
_COUNTS_SCHEMA = (
    "resample int, tp bigint, fp bigint, fn bigint, tn bigint, loss_sum double"
)


def compute_confidence_intervals(
    scores: DataFrame,
    by: Sequence[str],
    level: float = 0.95,
    resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact `estimate` and a percentile interval (`low`, `high`) per group and `metric`.

    Resamples in which a metric is undefined are ignored.
    """
    loss = score_log_loss()
    band = F.floor(F.log2(loss + _MIN_LOSS) * _BANDS_PER_DOUBLING)
    counts = (
        with_outcomes(scores.where(has_valid_loss() & is_binary(F.col("prediction"))))
        .groupBy(*by, "outcome", band.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.sum(loss).alias("sum"),
            F.sum(loss * loss).alias("squares"),
        )
    )

    def resample_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _bootstrap_counts(group, resamples, seed).assign(**dict(zip(by, key)))

    # The counts are tiny but expensive to resample, so repartition explicitly to stop AQE from coalescing them.
    if by:
        counts = counts.repartition(
            scores.sparkSession.sparkContext.defaultParallelism, *by
        )
    schema = StructType(
        [*counts.select(*by).schema, *StructType.fromDDL(_COUNTS_SCHEMA)]
    )
    n = sum(map(F.col, CONFUSION_CELLS))
    metrics_df = (
        counts.groupBy(*by)
        .applyInPandas(resample_group, schema)
        .withColumns({"n": n, "loss_n": n, "correct": F.col("tp") + F.col("tn")})
        .select(
            *by, "resample", "n", metrics.accuracy(), metrics.mcc(), metrics.log_loss()
        )
        .unpivot(
            [*by, "resample", "n"], ["accuracy", "mcc", "log_loss"], "metric", "value"
        )
    )
    is_observed = F.col("resample") == 0
    value = F.col("value")
    bounds = F.percentile(
        F.when(~is_observed, value), [(1 - level) / 2, (1 + level) / 2]
    )
    return metrics_df.groupBy(*by, "metric").agg(
        F.max("n").alias("n"),
        F.max(F.when(is_observed, value)).alias("estimate"),
        bounds[0].alias("low"),
        bounds[1].alias("high"),
    )


def _bootstrap_counts(counts: pd.DataFrame, resamples: int, seed: int) -> pd.DataFrame:
    """Return the confusion counts and loss sum of each resample. Resample 0 is the observed data."""
    rng = np.random.default_rng(seed)
    cell_counts = (
        counts.groupby("outcome")["n"]
        .sum()
        .reindex(list(CONFUSION_CELLS), fill_value=0)
        .to_numpy()
    )
    bands = counts.groupby("band")[["n", "sum", "squares"]].sum()
    n = cell_counts.sum()
    means = (bands["sum"] / bands["n"]).to_numpy()
    variances = np.maximum((bands["squares"] / bands["n"]).to_numpy() - means**2, 0)

    sampled_cells = rng.multinomial(n, cell_counts / n, resamples)
    sampled_bands = rng.multinomial(n, bands["n"].to_numpy() / n, resamples)
    # Losses vary slightly within a band, which adds an approximately normal error to their sum.
    sampled_losses = rng.normal(
        (sampled_bands * means).sum(1), np.sqrt((sampled_bands * variances).sum(1))
    )

    confusion_counts = pd.DataFrame(
        np.vstack([cell_counts, sampled_cells]), columns=list(CONFUSION_CELLS)
    )
    loss_sums = np.concatenate([[bands["sum"].sum()], np.maximum(sampled_losses, 0)])
    return confusion_counts.assign(
        resample=np.arange(resamples + 1), loss_sum=loss_sums
    )
