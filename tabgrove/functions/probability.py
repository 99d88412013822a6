"""Row-level expressions for predictions: class probabilities, loss and confusion matrix cell."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to this minimum before the log, so a confidently wrong prediction has finite loss.
PROBABILITY_FLOOR = 1e-15

# The (label, prediction) pair of each confusion matrix cell; 1 is the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def class_probability(probabilities: Column, index: int = 0) -> Column:
    """Return the class probability at `index`, or null if it is not in [0, 1]."""
    probability = F.get(probabilities, index)
    return F.when(probability.between(0, 1), probability)


def probability_vector(p1: Column) -> Column:
    """Return both class probabilities as an ML vector, matching the output of Spark's classifiers."""
    return F.when(p1.isNotNull(), array_to_vector(F.array(1 - p1, p1)))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to the probability of class 1."""
    return 1 / (1 + F.exp(-margin))


def is_binary(value: Column) -> Column:
    """Return whether a label or prediction is 0 or 1. The result is never null."""
    return F.coalesce(value.isin(0, 1), F.lit(False))


def is_correct(label: Column, prediction: Column) -> Column:
    """Return whether the prediction equals the label. A null on either side counts as incorrect."""
    return F.coalesce(label == prediction, F.lit(False))


def in_confusion_cell(cell: str, label: Column, prediction: Column) -> Column:
    """Return whether a row falls in the given confusion matrix cell: `tp`, `fp`, `fn` or `tn`."""
    cell_label, cell_prediction = CONFUSION_CELLS[cell]
    return (label == cell_label) & (prediction == cell_prediction)


def outcome(label: Column, prediction: Column) -> Column:
    """Return the name of a row's confusion matrix cell, or `none` if the label or prediction is not 0 or 1."""
    cell_cases = [
        F.when(in_confusion_cell(cell, label, prediction), cell)
        for cell in CONFUSION_CELLS
    ]
    return F.coalesce(*cell_cases, F.lit("none"))


def row_log_loss(label: Column, p0: Column, p1: Column | None = None) -> Column:
    """Return -ln of the true class probability, or null if it is missing or the label is not 0 or 1."""
    true_class_prob = F.when(label == 0, p0).when(
        label == 1, 1 - p0 if p1 is None else p1
    )
    return F.when(
        true_class_prob.isNotNull(),
        0.0 - F.log(F.greatest(true_class_prob, F.lit(PROBABILITY_FLOOR))),
    )


def flipped_row_log_loss(label: Column, p0: Column) -> Column:
    """Return the log loss obtained by incorrectly treating p0 as the probability of class 1.

    Probabilities are not clipped, so the result is null when p0 is 0 or 1. Better models score
    worse on this metric; use it only to reconcile legacy reports that were computed this way.
    """
    loss = -(label * F.log(p0) + (1 - label) * F.log(1 - p0))
    return F.when(is_binary(label) & (p0 > 0) & (p0 < 1), loss)
