import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tabgrove.llm.filter_audit import audit_filters, rank_orders_by_cost

SCHEMA = "part string, X boolean, Y boolean, Z boolean, amount long"
COSTS = {"X": 0.25, "Y": 40}


def make_rows() -> list[tuple]:
    rng = random.Random(0)
    failure_flags = [rng.choices([True, False, False, None], k=3) for _ in range(150)]
    return [
        (rng.choice("ab"), *flags, rng.choice([None, 0, 1, 2, 7]))
        for flags in failure_flags
    ]


def run_audit(spark, rows, weight=None):
    failure_conditions = {name: F.col(name) for name in "XYZ"}
    loss_conditions = {"long_lost": F.col("amount") > 1}
    return audit_filters(
        spark.createDataFrame(rows, SCHEMA),
        failure_conditions,
        F.col("part"),
        loss_conditions,
        weight,
    )


def test_weights_are_equivalent_to_repeating_rows(spark):
    repeated_rows = [row for row in make_rows() for _ in range(row[-1] or 0)]
    assert sorted(run_audit(spark, make_rows(), F.col("amount")).collect()) == sorted(
        run_audit(spark, repeated_rows).collect()
    )


def test_large_weights_do_not_overflow_and_negative_weights_are_rejected(spark):
    rows = [("a", True, False, False, 2**60), ("a", False, False, False, 2**62 + 1)]
    first_step = (
        run_audit(spark, rows, F.col("amount"))
        .where("filter_order = 'XYZ' AND step = 1")
        .first()
    )
    assert first_step[3:] == (2**62 + 1, 2**60, 0, 2**60, 6 * 2**60, 2**60)
    with pytest.raises(Exception, match="must not be negative"):
        run_audit(spark, [("a", True, False, False, -1)], F.col("amount")).collect()


def test_costs_match_brute_force_for_all_filter_orders(spark):
    def compute_cost(part, order):
        remaining, total_cost = [row for row in make_rows() if row[0] == part], 0.0
        for name in order:
            total_cost += COSTS.get(name, 0) * sum(row[-1] or 0 for row in remaining)
            remaining = [row for row in remaining if not row[1 + "XYZ".index(name)]]
        return total_cost

    expected = []
    for part in "ab":
        orders_by_cost = sorted(
            (compute_cost(part, order), "".join(order)) for order in permutations("XYZ")
        )
        expected += [
            (part, order, cost, rank)
            for rank, (cost, order) in enumerate(orders_by_cost, start=1)
        ]
    assert sorted(
        rank_orders_by_cost(
            run_audit(spark, make_rows(), F.col("amount")), COSTS
        ).collect()
    ) == sorted(expected)
    assert rank_orders_by_cost(run_audit(spark, []), COSTS).collect() == []
