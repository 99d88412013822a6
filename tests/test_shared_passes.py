"""Tests for the amount of data collected to the driver and the task count when boosting on feature columns."""

from dataclasses import replace

import numpy as np
from pyspark import RDD

from tabgrove.models import growth
from tabgrove.models.histograms import HistogramLayout
from tabgrove.models.settings import BoostingSettings


def make_noise_plan_and_sample(spark, max_depth):
    rng = np.random.default_rng(0)
    layout = HistogramLayout(np.full(8, 32), np.arange(8), np.zeros(8, np.bool_))
    rules = (
        replace(BoostingSettings(), split_penalty=0, min_child_weight=0)
        .split_rules(1)
        ._replace(unit=1e-3)
    )

    def make_block():
        sums = np.stack(
            [
                rng.integers(-500, 500, 4_000),
                np.full(4_000, 250),
                np.ones(4_000, np.int64),
            ]
        )
        bins = rng.integers(0, 33, (8, 4_000)).astype(np.uint8)
        sums[0] += (2.0 ** -np.arange(8) @ np.where(bins > 15, 20_000, -20_000)).astype(
            np.int64
        )
        return {"bins": bins, "sums": sums}

    sample_rdd = spark.sparkContext.parallelize([make_block() for _ in range(16)], 8)
    return (
        growth.TreePlan(
            layout, rules._replace(leaf_penalty=0), 8, max_depth, 0.3, (1, 1, 1), (1,)
        ),
        sample_rdd,
    )


def test_deep_level_histograms_are_not_collected_to_driver(spark, monkeypatch):
    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 0)
    plan, sample_rdd = make_noise_plan_and_sample(spark, max_depth=8)
    collected_bytes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        results = original_collect(rdd)
        collected_bytes.append(sum(result.nbytes for result in results))
        return results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    nodes = growth.grow_tree(plan, sample_rdd)
    assert len(nodes) > 400 and sum(collected_bytes) < 2_500_000
    monkeypatch.setattr(growth, "MAX_COLLECTED_CELLS", 10**9)
    assert growth.grow_tree(plan, sample_rdd) == nodes


def test_small_subtrees_are_batched_into_few_partitions(spark, monkeypatch):
    plan, sample_rdd = make_noise_plan_and_sample(spark, max_depth=9)
    expected = growth.grow_tree(plan, sample_rdd)
    partition_counts = []
    original_partition_by = RDD.partitionBy

    def spy_partition_by(rdd, num_partitions, *args):
        partition_counts.append(num_partitions)
        return original_partition_by(rdd, num_partitions, *args)

    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 2_500)
    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    assert growth.grow_tree(plan, sample_rdd) == expected
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism
