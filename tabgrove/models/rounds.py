"""Boosting round results, shared by column-based and vector-based training."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tabgrove.models.blocks import Block, EvolvingBlocks


class BoostingRound(NamedTuple):
    """One round's tree and, if computed, the mean training and validation losses after adding it.

    The `nodes` split on bin indices. The training set that produced them converts them to a model.
    """

    round_no: int
    nodes: list
    train_log_loss: float | None = None
    watch_log_loss: float | None = None


def compute_mean_losses(
    blocks: EvolvingBlocks,
    sum_losses: Callable[[Block], np.ndarray],
    row_counts: Sequence[int],
) -> list[float | None]:
    """Compute the mean of each loss from `sum_losses` in one pass, or None where its row count is zero."""
    sums = blocks.total(sum_losses) if any(row_counts) else row_counts
    return [
        float(total) / count if count else None
        for total, count in zip(sums, row_counts)
    ]
