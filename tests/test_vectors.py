"""Test building sparse vectors from column expressions."""

import numpy as np
from pyspark.sql import functions as F

from tabgrove.functions.vectors import sparse_vector


def test_sparse_vector_preserves_values_without_json_serialization(spark, capsys):
    values = [
        0.0,
        -0.0,
        None,
        0.1,
        -1 / 3,
        5e-324,
        np.finfo(float).max.item(),
        np.inf,
        -np.inf,
        np.nan,
    ]
    rows = [
        (row_id, first, second)
        for row_id, (first, second) in enumerate((a, b) for a in values for b in values)
    ]
    df = spark.createDataFrame(
        rows, "no long, first double, second double"
    ).repartition(3)
    vectors_df = df.select(
        "no",
        sparse_vector(
            500, [(F.lit(0), F.col("first")), (F.col("no") + 1, F.col("second"))]
        ),
    )
    actual = dict(vectors_df.collect())
    for row_id, first, second in rows:
        expected = {
            slot: value for slot, value in ((0, first), (row_id + 1, second)) if value
        }
        assert actual[row_id].size == 500 and actual[row_id].indices.tolist() == list(
            expected
        )
        assert np.array_equal(
            actual[row_id].values, list(expected.values()), equal_nan=True
        )
    vectors_df.explain(extended=True)
    assert "json" not in capsys.readouterr().out.lower()
