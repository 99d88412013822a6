"""Test per-task memory usage when training and explaining trees on wide vectors."""

import tracemalloc

import numpy as np
import pytest
from pyspark import RDD

from tabgrove.models.settings import BoostingSettings
from tabgrove.models.sparse import growth, splits
from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.boosting import SecondOrderCriterion
from tabgrove.models.sparse.columns import Histogram, SparseColumns
from tabgrove.plans import wide

CRITERION = SecondOrderCriterion(BoostingSettings().split_rules(2**40), 0.3)
FIXED_POINT_SCALE = round(1 / CRITERION.rules.unit)


def histogram(nodes, slots):
    """Build a histogram with three bins per node and slot. Using few distinct gradients makes many slots tie."""
    layout = BinCodeLayout(
        slots, bins_per_sign=3, zero_is_missing=True, used_codes=3 * slots
    )
    cells = (np.arange(nodes * slots)[:, None] << layout.bits | [4, 5, 6]).ravel()
    gradients = np.random.default_rng(0).integers(-3, 4, len(cells))
    ones = np.ones(len(cells), np.int64)
    totals = np.outer([0, 20 * FIXED_POINT_SCALE, 20], np.ones(nodes, np.int64))
    return (
        Histogram(
            cells,
            np.stack([gradients * FIXED_POINT_SCALE, ones * FIXED_POINT_SCALE, ones]),
        ),
        totals,
        layout,
    )


def test_split_search_peak_memory_is_below_histogram_size():
    large_histogram, totals, layout = histogram(nodes=100, slots=3_000)
    tracemalloc.start()
    try:
        best_splits = splits.find_best_splits(
            large_histogram, totals, layout, CRITERION
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        best_splits.is_made.all()
        and peak_bytes < large_histogram.cells.nbytes + large_histogram.sums.nbytes
    )


@pytest.mark.parametrize("at_a_time", [1, 7, 500])
def test_splits_and_tie_breaking_are_independent_of_chunk_size(monkeypatch, at_a_time):
    search_args = *histogram(nodes=3, slots=400), CRITERION
    expected = splits.find_best_splits(*search_args)
    monkeypatch.setattr(splits, "MAX_SEARCHED_CELLS", at_a_time)
    assert expected.is_made.all() and all(
        map(np.array_equal, splits.find_best_splits(*search_args), expected)
    )


def test_histogram_is_shuffled_in_small_records_without_double_counting(
    spark, monkeypatch
):
    n_rows = 30_000
    record_sizes = []
    partition_by = RDD.partitionBy
    layout = BinCodeLayout(
        1, bins_per_sign=n_rows, zero_is_missing=True, used_codes=n_rows
    )
    rows = np.arange(n_rows)
    sums = np.outer(
        [FIXED_POINT_SCALE, FIXED_POINT_SCALE, 1], np.ones(n_rows, np.int64)
    )
    sums[0, n_rows // 3 :] *= -1
    block = SparseColumns.of_entries(rows, layout.code(0, 1, rows))._asdict() | {
        "sums": sums
    }

    def spy_partition_by(rdd, *args):
        record_sizes.extend(rdd.map(lambda record: len(record[1][0])).collect())
        return partition_by(rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    config = growth.TreeGrowthConfig(
        layout, CRITERION, 1, 3, lambda sample, _: [sample["sums"]]
    )
    [tree] = growth.grow_trees(
        config, spark.sparkContext.parallelize([block] * 2, 2), [1], 1
    )
    assert [level.totals[-1].tolist() for level in tree.levels] == [
        [60_000],
        [20_000, 40_000],
    ]
    assert sum(record_sizes) == 2 * n_rows and max(record_sizes) <= 4_000


def test_explanation_plan_uses_one_python_worker_per_task(spark, small_dir, capsys):
    wide.wide_vector_reasons(spark, small_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
