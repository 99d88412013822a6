"""Tests for isotonic calibration against a worked example and the closed-form solution."""

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tabgrove.operators import recalibration
from tabgrove.plans.evaluation import RECALIBRATE_FROM, recalibrate_scores
from tabgrove.plans.shared_sql import DISTINCT_SCORES
from tests.sql import assert_same_rows, query_rows

SCORES_SCHEMA = "id int, model string, p0 double, label int"


def brute_force_isotonic_regression(
    train_pairs: list[tuple[float, int]], query_scores: list[float | None]
) -> list[float | None]:
    """Fit a non-increasing isotonic regression with the min-max formula and evaluate it at `query_scores`."""
    if not train_pairs:
        return [None] * len(query_scores)
    points, point_indices = np.unique(
        [p0 for p0, _ in train_pairs], return_inverse=True
    )
    cum_counts = np.concatenate([[0], np.bincount(point_indices).cumsum()])
    cum_positives = np.concatenate(
        [[0], np.bincount(point_indices, [label for _, label in train_pairs]).cumsum()]
    )
    fitted = np.ones(len(points))
    for start in range(len(points)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.minimum(
            fitted[start:], np.maximum.accumulate(means[::-1])[::-1]
        )
    return [
        None if p0 is None else float(fitted[max(bisect_right(points, p0) - 1, 0)])
        for p0 in query_scores
    ]


def compute_expected_scores(data_dir: str, start: datetime) -> list[tuple]:
    train_pairs = defaultdict(list)
    scores_by_model = defaultdict(dict)
    query = f"WITH {DISTINCT_SCORES} SELECT score_id, model_name, scored_at, p0, label FROM scores"
    for score_id, model, scored_at, p0, label in query_rows(data_dir, query):
        if scored_at >= start:
            scores_by_model[model][score_id] = p0
        elif p0 is not None and label in (0, 1):
            train_pairs[model].append((p0, label))
    return [
        (score_id, model, len(train_pairs[model]), p1)
        for model, scores in scores_by_model.items()
        for score_id, p1 in zip(
            scores,
            brute_force_isotonic_regression(train_pairs[model], list(scores.values())),
        )
    ]


def test_adjacent_violators_are_pooled(spark):
    train_pairs = [
        (0.1, 1),
        (0.2, 0),
        (0.3, 1),
        (0.3, 1),
        (0.3, 0),
        (0.8, 0),
        (0.5, None),
        (0.5, 2),
        (None, 1),
    ]
    train_df = spark.createDataFrame(
        [(0, None, *pair) for pair in train_pairs], SCORES_SCHEMA
    )
    steps_df = recalibration.fit_isotonic_calibration(train_df, ["model"])
    assert sorted(steps_df.select("p0", "n", "positives").collect()) == [
        (0.1, 1, 1),
        (0.2, 4, 2),
        (0.8, 1, 0),
    ]

    test_rows = [
        (i, None, p0, 1) for i, p0 in enumerate([0.0, 0.1999, 0.2, 0.79, 1.0, None])
    ] + [(6, "new", 0.5, 1)]
    result_df = recalibration.apply_calibration(
        spark.createDataFrame(test_rows, SCORES_SCHEMA), steps_df, ["model"], ["id"]
    )
    rows = result_df.orderBy("id").select("learned_from", "calibrated_p1").collect()
    assert rows == [
        (6, 1.0),
        (6, 1.0),
        (6, 0.5),
        (6, 0.5),
        (6, 0.0),
        (6, None),
        (0, None),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_closed_form(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    [(cutoff,)] = query_rows(
        data_dir, "SELECT quantile_disc(scored_at, 0.6) FROM score_log"
    )
    start = cutoff if folder == "awkward_dir" else RECALIBRATE_FROM
    assert_same_rows(
        recalibrate_scores(spark, data_dir, start).collect(),
        compute_expected_scores(data_dir, start),
    )


def test_chunked_pooling_matches_closed_form(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(recalibration, "RUN_POINTS", 9)
    monkeypatch.setattr(recalibration, "RUNS_JOINED", 6)
    rng = random.Random(5)
    p0_values = [round(rng.random(), 3) for _ in range(400)]
    rows = [
        (i, "rare" if i % 20 == 0 else "hot", p0, int(rng.random() > p0))
        for i, p0 in enumerate(p0_values)
    ]
    scores_df = spark.createDataFrame(rows, SCORES_SCHEMA)
    steps_df = recalibration.fit_isotonic_calibration(scores_df, ["model"])
    result = dict(
        recalibration.apply_calibration(scores_df, steps_df, ["model"], ["id"])[
            "id", "calibrated_p1"
        ].collect()
    )
    for model in ("hot", "rare"):
        model_rows = [row for row in rows if row[1] == model]
        expected = brute_force_isotonic_regression(
            [row[2:] for row in model_rows], [row[2] for row in model_rows]
        )
        assert [result[row[0]] for row in model_rows] == pytest.approx(expected)
