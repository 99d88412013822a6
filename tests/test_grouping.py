import random
from itertools import groupby

from pyspark.sql import functions as F

from tabgrove.operators.grouping import (
    get_best_within_tolerance,
    get_latest_per_key,
    with_rank,
    with_running_totals,
)
from tests.sql import assert_same_rows


def make_skewed_rows():
    rng = random.Random(3)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), position, rng.randint(-3, 9))
        for position in range(500)
    ]


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    expected = []
    for _, group_rows in groupby(
        sorted(make_skewed_rows(), key=lambda row: (str(row[0]), -row[1])),
        lambda row: row[0],
    ):
        group_rows = list(group_rows)
        amounts = [amount for _, _, amount in group_rows]
        expected += [
            (*row, sum(amounts[:index]), sum(amounts))
            for index, row in enumerate(group_rows)
        ]
    df = spark.createDataFrame(make_skewed_rows(), "key string, place int, amount int")
    assert_same_rows(
        with_running_totals(df, ["key"], [F.desc("place")], ["amount"]).collect(),
        expected,
    )


def test_skewed_key_is_ranked_across_multiple_partitions(spark, as_if_large):
    df = spark.range(4000).select(F.lit("hot").alias("key"), F.col("id").alias("place"))
    ranked_rows = (
        with_rank(df, ["key"], ["place"], "rank", "size")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all((row.rank, row.size) == (row.place, 4000) for row in ranked_rows)
    assert len({row.task for row in ranked_rows}) > 1


def test_ranks_match_on_small_and_large_table_paths(spark, request):
    rows = make_skewed_rows()
    positions_by_key = {
        key: [row[1] for row in rows if row[0] == key] for key, _, _ in rows
    }
    expected = [
        (*row, positions_by_key[row[0]].index(row[1]), len(positions_by_key[row[0]]))
        for row in rows
    ]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    assert_same_rows(
        with_rank(df, ["key"], ["place"], "rank", "size").collect(), expected
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        with_rank(df, ["key"], ["place"], "rank", "size").collect(), expected
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, 3, "tied"),
        (1, 2, 4, None),
        (None, 1, 1, "no key"),
    ]
    df = spark.createDataFrame(rows, "key int, revision int, id int, value string")
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["revision", "id"]).collect(), rows[2:]
    )


def test_ties_within_tolerance_are_broken_by_sort_order(spark):
    rows = [
        ("g", 1, 0.9),
        ("g", 2, 1 - 1e-13),
        ("g", 3, 1.0),
        ("g", 0, None),
        (None, 1, 0.5),
        ("h", 1, None),
    ]
    df = spark.createDataFrame(rows, "key string, place int, score double")
    assert_same_rows(
        get_best_within_tolerance(df, ["key"], "score", 1e-12, ["place"]).collect(),
        [rows[1], rows[4]],
    )
