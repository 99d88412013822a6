"""Tests that jobs do not limit the number of rows in their parameter tables."""

import random

import pytest

from tabgrove.plans import evaluation, evaluation_sql, forests
from tabgrove.streaming import census, census_sql
from tests import awkward
from tests.sql import assert_matches_sql

N_SCENARIOS = 5_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)
    scenarios = [
        {
            "scenario_id": scenario_id,
            "gain_true_positive": rng.randint(-2, 20),
            "cost_false_positive": rng.randint(-2, 20),
            "threshold": rng.choice(
                [0.0, 0.5, 1.0, round(rng.random(), 3), rng.random()]
            ),
        }
        for scenario_id in range(N_SCENARIOS)
    ]
    tables = awkward.tables()
    tables |= {"gain_scenarios": scenarios, "score_log": tables["score_log"][:60]}
    return awkward.write_tables(tmp_path_factory.mktemp("scenarios"), tables)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (evaluation.custom_gain, evaluation_sql.CUSTOM_GAIN),
        (evaluation.best_gain_threshold, evaluation_sql.BEST_GAIN_THRESHOLD),
        (census.stream_daily_gain, census_sql.STREAM_DAILY_GAIN),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_thousands_of_scenarios_match_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_gain_curve_and_threshold_tuning_cover_all_scenarios(spark, data_dir):
    point_counts = (
        evaluation.gain_curve(spark, data_dir).groupBy("model_name").count().collect()
    )
    assert {row["count"] for row in point_counts} == {101 * N_SCENARIOS}
    assert sorted(
        row.scenario_id for row in forests.gain_tuned_forest(spark, data_dir).collect()
    ) == list(range(N_SCENARIOS))


def test_regional_forests_handle_skewed_region_sizes(spark, tmp_path):
    records = awkward.make_learnable_tables()["census_records"]
    records = [
        row | {"district_id": index // 2 if index < 16 else 99}
        for index, row in enumerate(records)
    ]
    districts = [
        {
            "district_id": district_id,
            "district_name": "d",
            "region_name": f"r/{district_id}=%",
        }
        for district_id in (*range(8), 99)
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"census_records": records, "districts": districts}
    )
    regions = {
        row.region_name: row
        for row in forests.regional_forests(spark, data_dir).collect()
    }
    large_region = regions.pop("r/99=%")
    assert large_region.records == len(records) - 16 and large_region.accuracy > 0.85
    assert {name: row.records for name, row in regions.items()} == {
        f"r/{district_id}=%": 2 for district_id in range(8)
    }
