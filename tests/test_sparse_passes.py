"""Tests for histogram aggregation and row routing on sparse blocks, checked against naive loops."""

from collections import Counter

import numpy as np
import pytest

from tabgrove.models import forest
from tabgrove.models.settings import ForestSettings
from tabgrove.models.sparse import bitsets, columns, growth
from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.splits import Splits

SPACE = BinCodeLayout(width=6, bins_per_sign=3, zero_is_missing=False, used_codes=42)
ROWS = 2_000


@pytest.fixture(scope="module")
def bins():
    return np.random.default_rng(0).integers(
        0, SPACE.missing_bin + 1, (SPACE.width, ROWS)
    )


def stored(bins):
    slots, rows = np.nonzero(bins != SPACE.empty_bin)
    codes = slots << SPACE.bits | bins[slots, rows]
    order = np.argsort(codes, kind="stable")
    return columns.SparseColumns.of_entries(rows[order], codes[order])


@pytest.mark.parametrize("cells_per_entry", [0, 4], ids=["sorted", "tabled"])
def test_histogram_sums_only_candidate_features_of_each_node(
    bins, monkeypatch, cells_per_entry
):
    monkeypatch.setattr(columns, "_CELLS_PER_ENTRY", cells_per_entry)
    rng = np.random.default_rng(1)
    slots = np.array([0, 2, 3, 5])
    nodes = rng.integers(-1, 4, ROWS)
    row_stats = rng.integers(1, 9, (2, ROWS))
    candidate_mask = rng.random((4, 4)) < 0.5
    expected = Counter()
    for row in np.flatnonzero(nodes >= 0):
        for slot in slots[candidate_mask[nodes[row]]]:
            if bins[slot, row] != SPACE.empty_bin:
                expected[
                    nodes[row] * SPACE.size + (slot << SPACE.bits | bins[slot, row])
                ] += row_stats[0, row]
    cells, sums = stored(bins).histogram(SPACE, nodes, row_stats, slots, candidate_mask)
    assert list(zip(cells, sums[0])) == sorted(expected.items())


@pytest.mark.parametrize("laid_out", [0, 10**6], ids=["level by level", "laid out"])
def test_row_routing_matches_naive_tree_traversal(bins, monkeypatch, laid_out):
    monkeypatch.setattr(growth, "MAX_LAID_OUT_BINS", laid_out)
    rng, totals, splits_by_node = (
        np.random.default_rng(2),
        np.zeros((1, 1), np.int64),
        {},
    )
    tree = growth.GrownTree(
        1, [growth.Level(np.array([1]), totals, Splits.none(totals))]
    )
    for _ in range(5):
        node_nos, totals, _ = tree.levels[-1]
        is_split, missing_left = node_nos % 5 > 0, rng.random(len(node_nos)) < 0.5
        slots = rng.integers(0, SPACE.width, len(is_split))
        split_bins = rng.integers(1, SPACE.missing_bin - 1, len(is_split))
        tree.split(
            totals,
            Splits(
                is_split * 1.0, slots << SPACE.bits | split_bins, missing_left, totals
            ),
        )
        splits_by_node |= dict(
            zip(
                node_nos[is_split],
                zip(slots[is_split], split_bins[is_split], missing_left[is_split]),
            )
        )

    def find_node_index(row, node_no=1):
        while node_no in splits_by_node:
            slot, split_bin, missing_left = splits_by_node[node_no]
            is_missing = bins[slot, row] == SPACE.missing_bin
            node_no = 2 * node_no + (
                not missing_left if is_missing else bins[slot, row] > split_bin
            )
        return {
            leaf_no: index for index, leaf_no in enumerate(tree.levels[-1].node_nos)
        }.get(node_no, -1)

    assert tree.locate(
        stored(bins), SPACE, np.ones((1, ROWS), np.int64)
    ).tolist() == list(map(find_node_index, range(ROWS)))


def make_forest_level_and_blocks(bins, max_copies, depth, block_count=1):
    """Build a level step for three trees, and blocks with no missing values and row counts of up to `max_copies`."""
    rng = np.random.default_rng(3)
    settings = ForestSettings()
    block = stored(bins % SPACE.missing_bin)._asdict() | {
        "labels": bins[:3].sum(axis=0) + rng.integers(0, 6, ROWS) > 13,
        "counts": np.where(
            rng.random(ROWS) < 0.05, rng.integers(1, max_copies + 1, ROWS), 1
        ),
        "keys": rng.integers(-(2**63), 2**63, ROWS),
    }
    plan = forest._plan(SPACE, settings, None)
    zero_totals = np.zeros((2, 1), np.int64)
    trees = [
        growth.GrownTree(
            tree_no,
            [growth.Level(np.array([1]), zero_totals, Splits.none(zero_totals))],
        )
        for tree_no in (1, 2, 3)
    ]
    for _ in range(depth):
        step = growth._LevelStep(plan, trees)
        step.settle(
            *step.search(
                *growth._merge_partial_stats(*step.measure([block] * block_count))
            )
        )
    return growth._LevelStep(plan, trees), [block] * block_count


@pytest.mark.parametrize("copies", [1, 100_000])
@pytest.mark.parametrize("depth", [0, 1, 4])
def test_forest_bitset_histogram_matches_entry_scan(bins, monkeypatch, copies, depth):
    step, blocks = make_forest_level_and_blocks(bins, copies, depth)
    with monkeypatch.context() as patched:
        patched.setattr(
            columns.SparseColumns,
            "histogram",
            lambda *_: pytest.fail("The entries were visited."),
        )
        [bitset_stats] = step.measure(blocks)
    monkeypatch.setattr(bitsets, "MAX_CODES", 0)
    [scan_stats] = step.measure(blocks)
    assert len(bitset_stats[0]) > 10 * 2 ** depth and all(
        map(np.array_equal, bitset_stats, scan_stats)
    )


@pytest.mark.parametrize("depth", [0, 3])
def test_flushing_partial_histograms_gives_same_splits(spark, bins, monkeypatch, depth):
    step, blocks = make_forest_level_and_blocks(bins, 5, depth, block_count=6)
    [full_stats] = step.measure(blocks)
    expected_totals, expected_splits = step.search(*full_stats)
    monkeypatch.setattr(growth, "MAX_HELD_CELLS", 20)
    assert len(list(step.measure(blocks))) == 6
    actual_totals, actual_splits = growth._find_level_splits(
        step, spark.sparkContext.parallelize(blocks, 2)
    )
    assert np.array_equal(actual_totals, expected_totals) and all(
        map(np.array_equal, actual_splits, expected_splits)
    )
