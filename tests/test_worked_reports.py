"""Test reports against hand-computed results on a small dataset with nulls, duplicates and ties."""

from datetime import date, datetime
from math import log

import pytest

from tabgrove.plans import evaluation, preparation
from tests import awkward
from tests.sql import assert_same_rows


def january_date(day: int) -> datetime:
    return datetime(2024, 1, day)


def score(score_id, model_name, record_id, district_id, day, label, prediction, p0):
    probability = None if p0 is None else [p0, 1 - p0]
    timestamps = {"scored_at": january_date(day), "logged_at": january_date(day)}
    ids = {"score_id": score_id, "record_id": record_id, "district_id": district_id}
    return (
        ids
        | timestamps
        | {
            "model_name": model_name,
            "label": label,
            "prediction": prediction,
            "probability": probability,
        }
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    "score_log": [
        score(1, "a", 1, 10, 1, 1, 1.0, 0.2),
        score(1, "a", 1, 10, 1, 1, 1.0, 0.2),
        score(2, "a", 2, 11, 7, 0, 1.0, 0.25),
        score(3, "a", 2, 11, 7, 0, 0.0, 1.0),
        score(4, "a", None, None, 8, None, 0.0, None),
        score(5, "b", 1, 10, 1, 1, 0.0, 0.8),
        score(6, "b", 2, 10, 1, 0, 0.0, 0.5),
    ],
    "districts": rows(
        "district_id district_name region_name", (10, "d", "north"), (11, "d", None)
    ),
    "census_arrivals": rows(
        "arrival_id record_id revision withdrawn sex",
        (1, 1, 2, None, "old"),
        (2, 1, 2, False, None),
        (2, 1, 2, False, None),
        (3, 2, 1, False, "f"),
        (4, 2, 2, True, "f"),
    ),
    "income_checks": rows(
        "check_id record_id checked_at income",
        (1, 1, january_date(2), ">50K"),
        (2, 1, january_date(2), "<=50K"),
        (3, 1, january_date(9), None),
        (4, 2, january_date(1), "?"),
        (4, 2, january_date(1), "?"),
    ),
    "census_records": rows(
        "record_id sex hours_per_week income",
        (1, "m", 10, "<=50K"),
        (2, "m", 9, "<=50K"),
        (3, "F", 10, " <=50k."),
        (4, "F", 9, None),
        (5, None, None, "?"),
    ),
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = awkward.write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda job, condition="true": job(spark, data_dir).where(condition).collect()


def test_column_profile(result):
    assert_same_rows(
        result(
            preparation.column_profile,
            "column_name IN ('sex', 'hours_per_week', 'capital_gain')",
        ),
        [
            ("sex", 5, 1, 2, "F", 2, None, None, None),
            ("hours_per_week", 5, 1, 2, "9", 2, 9, 10, 9.5),
            ("capital_gain", 5, 5, 0, None, 0, None, None, None),
        ],
    )


def test_label_audit(result):
    assert_same_rows(
        result(preparation.label_audit),
        [
            ("<=50K", 0, "clean", 2, 0.4),
            (" <=50k.", 1, "misspelt_low", 1, 0.2),
            (None, 1, "missing", 1, 0.2),
            ("?", 1, "other", 1, 0.2),
        ],
    )


def test_calibration_table(result):
    assert_same_rows(
        result(evaluation.calibration_table),
        [
            ("a", 2, 3, 0.65 / 3, 1 / 3, -(2 * log(0.8) + log(0.25)) / 3),
            ("a", 9, 1, 1.0, 1.0, 0.0),
            ("b", 5, 1, 0.5, 1.0, -log(0.5)),
            ("b", 8, 1, 0.8, 0.0, -log(0.2)),
        ],
    )


def test_report_by_geography(result):
    assert_same_rows(
        result(evaluation.report_by_geography, "model_name = 'a'"),
        [
            ("a", "district", "north", 10, 2, 2, 0, 0, 0, 1.0, 1.0, None),
            ("a", "district", None, 11, 2, 0, 1, 0, 1, 0.5, 1.0, None),
            ("a", "district", None, None, 1, 0, 0, 0, 0, 0.0, 1.0, None),
            ("a", "region", "north", None, 2, 2, 0, 0, 0, 1.0, 1.0, None),
            ("a", "region", None, None, 3, 0, 1, 0, 1, 1 / 3, 1.0, None),
            ("a", "all", None, None, 5, 2, 1, 0, 1, 0.6, 0.6, 2 / 12**0.5),
        ],
    )


def test_report_by_category(result):
    assert_same_rows(
        result(evaluation.report_by_category, "feature = 'sex'"),
        [
            ("a", "sex", "unknown", 2, 2, 0, 0, 0, 1.0, 1.0, None),
            ("b", "sex", "unknown", 1, 0, 0, 1, 0, 0.0, 0.0, None),
        ],
    )


def test_report_rolling_week(result):
    assert_same_rows(
        result(evaluation.report_rolling_week, "model_name = 'a'"),
        [
            ("a", date(2024, 1, 1), 2, 1.0, 2, 1.0, None, -log(0.8)),
            (
                "a",
                date(2024, 1, 7),
                2,
                0.5,
                4,
                0.75,
                2 / 12**0.5,
                -(2 * log(0.8) + log(0.25)) / 4,
            ),
            ("a", date(2024, 1, 8), 1, 0.0, 3, 1 / 3, None, -log(0.25) / 2),
        ],
    )


def test_report_on_verified_income(result):
    assert_same_rows(
        result(evaluation.report_on_verified_income),
        [
            ("a", 4, 3, 3, 1, 1, 1, 0, 1 / 3, -0.5),
            ("b", 2, 2, 2, 0, 0, 1, 1, 0.5, None),
        ],
    )


def test_paired_model_comparison(result):
    assert_same_rows(
        result(evaluation.paired_model_comparison),
        [("a", "b", 2, 1, 1, 0, 0, 0.5, 1.0)],
    )


def test_blended_model_report(result):
    losses = (-log(0.8) / 2, -(log(0.2) + log(0.5)) / 2, -(log(0.5) + log(0.75)) / 2)
    assert_same_rows(
        result(evaluation.blended_model_report), [("a", "b", 2, *losses, 0.5)]
    )
