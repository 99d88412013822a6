"""Build sparse vectors from column expressions, at a cost independent of the vector size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, entries: Sequence[tuple[Column, Column]]) -> Column:
    """Build a sparse vector of length `size` from (index, value) pairs in ascending index order.

    Zero and null values are omitted. Spark cannot cast to a vector, but it accepts the underlying
    struct from Arrow, so whole batches are converted without a round trip through strings.
    """
    num_entries = len(entries)
    field_names = VectorUDT.sqlType().names

    @F.arrow_udf(VectorUDT())
    def to_sparse_vectors(indices: pa.Array, values: pa.Array) -> pa.Array:
        num_rows, values = len(indices), pc.list_flatten(values).fill_null(0)
        nonzero = np.flatnonzero(values.to_numpy())
        offsets = np.searchsorted(
            nonzero, np.arange(num_rows + 1) * num_entries
        ).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, arr.take(nonzero))
            for arr in (pc.list_flatten(indices), values)
        ]
        vector_types = np.full(num_rows, _SPARSE_VECTOR_TYPE, np.int8)
        sizes = np.full(num_rows, size, np.int32)
        return pa.StructArray.from_arrays(
            [vector_types, sizes, *list_arrays], field_names
        )

    indices = F.array(*(index.cast("int") for index, _ in entries)).cast("array<int>")
    return to_sparse_vectors(
        indices,
        F.array(*(value.cast("double") for _, value in entries)).cast("array<double>"),
    )
