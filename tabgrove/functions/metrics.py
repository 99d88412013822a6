"""Classification metrics, computed in two layers.

*Additive aggregates* can be summed across partitions, districts, days or micro-batches. *Derived
metrics* are plain expressions over the aggregate columns. Any report therefore needs one scan,
any number of cheap rollups, and a projection. Undefined metrics are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabgrove.functions.probability import CONFUSION_CELLS, in_confusion_cell

COUNT_AGG_COLUMNS = ("n", *CONFUSION_CELLS, "correct", "positives")
LOSS_AGG_COLUMNS = ("loss_sum", "loss_n")


def count_aggregates(label: Column, prediction: Column) -> list[Column]:
    """Return the aggregate expressions for `COUNT_AGG_COLUMNS`."""
    return [
        F.count("*").alias("n"),
        *(
            F.count_if(in_confusion_cell(cell, label, prediction)).alias(cell)
            for cell in CONFUSION_CELLS
        ),
        F.count_if(label == prediction).alias("correct"),
        F.count_if(label == 1).alias("positives"),
    ]


def loss_aggregates(loss: Column) -> list[Column]:
    """Return the aggregate expressions for `LOSS_AGG_COLUMNS`, excluding rows with a null loss."""
    return [F.sum(loss).alias("loss_sum"), F.count(loss).alias("loss_n")]


def class_count_aggregates(
    label: Column, weight_col: str | None = None
) -> list[Column]:
    """Count class 1 and class 0 rows as `positives` and `negatives`, optionally weighted by `weight_col`."""

    def count_where(condition: Column) -> Column:
        return (
            F.count_if(condition)
            if weight_col is None
            else F.sum(F.when(condition, F.col(weight_col)).otherwise(0))
        )

    return [
        count_where(label == 1).alias("positives"),
        count_where(label == 0).alias("negatives"),
    ]


def rollup_aggregates(*agg_columns: str) -> list[Column]:
    """Return expressions that sum finer-grained aggregates, keeping their column names."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in agg_columns]


def accuracy() -> Column:
    """Return the fraction of all rows whose prediction equals the label."""
    return F.try_divide("correct", "n").alias("accuracy")


def majority_baseline() -> Column:
    """Return the accuracy of always predicting the majority class."""
    positive_rate = F.try_divide("positives", "n")
    return F.greatest(positive_rate, 1 - positive_rate).alias("majority_baseline")


def log_loss() -> Column:
    """Return the mean log loss over rows with a non-null loss."""
    return F.try_divide("loss_sum", "loss_n").alias("log_loss")


def prior_log_loss(share: Column) -> Column:
    """Return the log loss of predicting the positive rate `share` for every row."""
    entropy = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    return F.when(share.isin(0, 1), 0.0).otherwise(entropy)


def mcc() -> Column:
    """Return the Matthews correlation coefficient.

    Uses doubles because the product of four counts can easily overflow a long.
    """
    tp, fp, fn, tn = (F.col(cell).cast("double") for cell in CONFUSION_CELLS)
    marginal_product = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return F.try_divide(tp * tn - fp * fn, F.sqrt(marginal_product)).alias("mcc")


def gain(
    gain_true_positive: Column | float, cost_false_positive: Column | float
) -> Column:
    """Return the net gain of acting on the selected rows, computed from `tp` and `fp`."""
    return (F.col("tp") * gain_true_positive - F.col("fp") * cost_false_positive).alias(
        "gain"
    )


def classification_report_columns() -> list[Column | str]:
    """Return the classification report columns, derived from the count and loss aggregates."""
    return ["n", *CONFUSION_CELLS, accuracy(), majority_baseline(), log_loss(), mcc()]
