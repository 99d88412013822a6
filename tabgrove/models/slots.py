"""Sparse access to feature vectors, so cost scales with stored entries rather than vector size."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The row indices and values of one slot's non-zero entries in a batch.
SparseInput = tuple[np.ndarray, np.ndarray]

_SLOT_PREFIX = "slot_"


def slot_name(slot: int) -> str:
    """Return the feature name used for a vector slot in the node table."""
    return f"{_SLOT_PREFIX}{slot}"


def slot_of(name: str) -> int:
    """Parse the slot index from a name produced by `slot_name`."""
    return int(name.removeprefix(_SLOT_PREFIX))


def entry_columns(vector: Column) -> list[Column]:
    """Return a vector's `indices` (null for dense vectors) and `values` columns."""
    vector_struct = F.unwrap_udt(vector)
    return [
        vector_struct["indices"].alias("indices"),
        vector_struct["values"].alias("values"),
    ]


def extract_nonzero_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (rows, slots, values) of the non-zero entries in a batch of `entry_columns`.

    NaN is treated as zero, and a null vector as all zeros.
    """
    lengths = pc.list_value_length(batch["values"]).fill_null(0).to_numpy()
    rows = np.arange(len(batch)).repeat(lengths)
    values = pc.list_flatten(batch["values"]).to_numpy()
    slots = np.arange(len(values)) - (np.cumsum(lengths) - lengths).repeat(lengths)
    is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    slots[is_sparse.repeat(lengths)] = pc.list_flatten(batch["indices"]).to_numpy()
    is_nonzero = (values != 0) & ~np.isnan(values)
    return rows[is_nonzero], slots[is_nonzero], values[is_nonzero]


class SlotInputs(NamedTuple):
    """The names of the slots that a vector-based model splits on."""

    names: Sequence[str]

    def of(self, batch: pa.RecordBatch) -> dict[str, SparseInput]:
        """Group the non-zero entries in a batch of `entry_columns` by slot, keeping only the slots in `names`."""
        rows, slots, values = extract_nonzero_entries(batch)
        order = np.argsort(slots)
        model_slots = np.array([slot_of(name) for name in self.names], np.int64)
        starts, stops = np.searchsorted(
            slots[order], [model_slots, model_slots + 1]
        ).tolist()
        rows, values = rows[order], values[order]
        return {
            name: (rows[start:stop], values[start:stop])
            for name, start, stop in zip(self.names, starts, stops)
        }
