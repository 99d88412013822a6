import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tabgrove.llm import queries, queries_sql
from tabgrove.llm.filter_audit import (
    OUTCOMES,
    PackedCounters,
    audit_filters,
    quality_signals,
)
from tests.llm import corpora
from tests.sql import assert_matches_sql, assert_same_rows


def run_all_filter_orders(
    rows: list[tuple[str, str, bool]], filter_names: str
) -> list[tuple]:
    """Build the expected audit by applying every filter order to rows of (part, failed filters, counts as loss)."""
    report, shapley = [], Counter()
    for part in {row[0] for row in rows}:
        part_rows = [
            (failed, counts_as_loss)
            for row_part, failed, counts_as_loss in rows
            if row_part == part
        ]
        for order in permutations(filter_names):
            remaining, already_removed = part_rows, []
            for step, name in enumerate(order, start=1):
                removed = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(name in row[0] for row in already_removed)
                unique = sum(row[0] == name for row in part_rows)
                counts = (len(remaining), len(removed), redundant, unique)
                report.append(
                    (
                        part,
                        "".join(order),
                        step,
                        counts,
                        name,
                        sum(row[1] for row in removed),
                    )
                )
                shapley[part, name] += len(removed)
                already_removed = already_removed + removed
    return [
        (part, order, step, *counts, shapley[part, name], lost)
        for part, order, step, counts, name, lost in report
    ]


@pytest.mark.parametrize("names", ["x", "xyz", "ABCDE"])
def test_audit_matches_brute_force_for_all_filter_orders(spark, names):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", ""]),
            "".join(n for n in names if rng.random() < 0.3),
            rng.random() < 0.5,
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [
            (part or None, failed or None, counts_as_loss)
            for part, failed, counts_as_loss in rows
        ]
    )
    failure_conditions = {name: F.col("_2").contains(name) for name in names}
    audit_df = audit_filters(df, failure_conditions, F.col("_1"), {"lost": F.col("_3")})
    assert audit_df.columns == ["part", "filter_order", "step", *OUTCOMES, "lost"]
    assert_same_rows(audit_df.collect(), run_all_filter_orders(rows, names))


def test_packed_counters_hold_large_counts_and_raise_on_overflow():
    counters, large_count = PackedCounters(5), 2**55
    kept, removed, *_, shapley = counters.unpack(
        counters.total([0, 0b00001, 0b11111], [3, large_count, 1])
    )
    assert len(kept) == 600 and (kept[0], removed[0], shapley[0]) == (
        3,
        large_count + 1,
        120 * large_count + 24,
    )
    assert (kept[1], removed[1], shapley[1]) == (3, 0, 24)
    with pytest.raises(OverflowError):
        counters.unpack(counters.total([1], [2**63 - 1]))


def test_flags_duplicate_only_when_smaller_id_has_same_text(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (None, "same"),
        (3, "Same"),
        (4, None),
        (5, ""),
    ]
    signals_df = quality_signals(corpora.documents(spark, rows), F.col("source"))
    assert signals_df.count() == len(rows)
    assert sorted(row.doc_id for row in signals_df.where("is_copy").collect()) == [2, 5]


def test_report_matches_sql_on_real_corpus(spark, medium_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, medium_dir),
        medium_dir,
        queries_sql.FILTER_INTERACTIONS_SQL,
    )


def test_report_matches_sql_on_edge_cases_and_threshold_boundaries(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
        ["A" + "🙂" * 9],
        ["A" + "🙂" * 8],
    ]
    rows = [
        *corpora.make_edge_case_rows(),
        *enumerate(map(" ".join, boundary_cases), start=70),
        (80, corpora.generate_text(5, 150_000)),
    ]
    labels = [
        (0, 1),
        (50, 0),
        (50, 1),
        (50, 1),
        (51, None),
        (None, 1),
        (71, 0),
        (999, 1),
    ]
    data_dir = corpora.write_data_dir(tmp_path, rows, labels)
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        data_dir,
        queries_sql.FILTER_INTERACTIONS_SQL,
    )


@pytest.mark.parametrize("names", [[], ["long name"], list("ABCDEFGH")])
def test_rejects_invalid_filter_names_or_count(spark, names):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), F.lit(""))
