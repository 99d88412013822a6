"""Tests of model quality on held-out data, running the training jobs with their full settings."""

from functools import partial

import numpy as np
import pytest

from tabgrove.census import CENSUS_ROLES
from tabgrove.models.trees import BoosterModel
from tabgrove.operators.evaluation import evaluate_models
from tabgrove.plans import boosters, comparison, forests, serving, steps
from tabgrove.plans.inputs import gain_scenarios, load_labelled_records
from tabgrove.plans.shared_sql import LABEL, LATEST_ARRIVALS, loss, tree_traversal_ctes
from tabgrove.sources.registry import ModelRegistry
from tests.background import started
from tests.sql import query_rows

N_RECORDS = 11_000

PUBLISHING_JOBS = (
    boosters.boosting_parameter_search,
    boosters.boosting_early_stopping,
    serving.retrain_and_challenge,
)
OTHER_JOBS = (
    boosters.boosting_holdout_scores,
    boosters.boosting_model_export,
    boosters.boosting_resume_after_stop,
    steps.forest_score,
    steps.boosting_score,
    forests.forest_cross_validation,
    forests.forest_learning_curve,
    forests.forest_feature_importance,
    forests.gain_tuned_forest,
)


@pytest.fixture(scope="module")
def registries(spark, tmp_path_factory):
    return {
        job: ModelRegistry(spark, str(tmp_path_factory.mktemp(job.__name__)))
        for job in PUBLISHING_JOBS
    }


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, registries):
    tasks = {job: partial(job, spark, medium_dir) for job in OTHER_JOBS}
    tasks |= {
        job: partial(job, spark, medium_dir, registry.folder.path)
        for job, registry in registries.items()
    }
    with started(spark, tasks) as futures:
        yield lambda job: futures[job].result()


def assert_metrics_beat_baseline(row, margin: float, max_log_loss: float):
    assert row.accuracy > row.majority_baseline + margin
    assert row.log_loss < max_log_loss


def assert_scores_beat_baseline(scores, margin: float, max_log_loss: float):
    assert (scores.prediction == scores.label).mean() > 1 - scores.label.mean() + margin
    assert (
        -np.log(np.where(scores.label == 1, scores.p1, 1 - scores.p1)).mean()
        < max_log_loss
    )


def test_income_comparison_runs_end_to_end_from_csv(spark, medium_dir, capsys):
    forest, booster = comparison.census_income_comparison(spark, medium_dir).collect()
    assert (forest.model, booster.model) == ("random_forest", "gradient_boosting")
    assert (
        forest[1:4] == booster[1:4] and forest.tp + forest.fn == booster.tp + booster.fn
    )
    for row in (forest, booster):
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.n
            == pytest.approx(0.3 * row.input_rows, rel=0.1)
        )
        assert_metrics_beat_baseline(row, 0.05, 0.53)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "education.num",
            "features: vector",
            "only showing top 5 rows",
            "mcc",
        )
    )


def test_booster_beats_baseline_on_holdout_set(result_of):
    scores = result_of(boosters.boosting_holdout_scores).toPandas()
    test_scores = scores[scores.side == "test"]
    assert scores.record_id.nunique() == len(
        scores
    ) == N_RECORDS and scores.p1.count() == len(test_scores)
    assert np.allclose(test_scores.p1, 1 / (1 + np.exp(-test_scores.margin)))
    assert_scores_beat_baseline(test_scores, 0.07, 0.5)


@pytest.mark.parametrize("job", [steps.forest_score, steps.boosting_score])
def test_scoring_steps_beat_baseline(result_of, job):
    assert_scores_beat_baseline(result_of(job).toPandas(), 0.05, 0.53)


def test_exported_booster_is_valid_node_table(spark, medium_dir, result_of):
    nodes_df = result_of(boosters.boosting_model_export)
    nodes = nodes_df.toPandas()
    assert (
        sorted(nodes.tree_no[nodes.node_no == 1]) == list(range(1, 101))
        and nodes.node_no.max() < 2048
    )
    splits = nodes[nodes.feature.notna()]
    children = {
        (t, 2 * n + side)
        for t, n in zip(splits.tree_no, splits.node_no)
        for side in (0, 1)
    }
    assert children == {(t, n) for t, n in zip(nodes.tree_no, nodes.node_no) if n > 1}
    assert (
        splits[["tree_no", "feature", "category"]]
        .drop_duplicates()
        .groupby("tree_no")
        .size()
        .max()
        <= 54
    )
    model = BoosterModel.from_table(nodes_df, CENSUS_ROLES)
    assert_metrics_beat_baseline(
        evaluate_models(
            {"exported": model}, load_labelled_records(spark, medium_dir)
        ).first(),
        0.1,
        0.4,
    )


def test_resumed_booster_keeps_improving(result_of):
    history = (
        result_of(boosters.boosting_resume_after_stop)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    assert list(history.run_no) == [1] * 50 + [2] * 50 and set(history.n) == {N_RECORDS}
    losses = history.log_loss
    assert (
        losses[1] > losses[50] > losses[100]
        and losses[100] < 0.4
        and abs(losses[51] - losses[50]) < 0.01
    )


def test_parameter_search_publishes_best_model(result_of, registries):
    rows = result_of(boosters.boosting_parameter_search).collect()
    [best] = [row for row in rows if row.is_best]
    assert len(rows) == 4 and best.log_loss == min(row.log_loss for row in rows) < 0.43
    for row in rows:
        assert_metrics_beat_baseline(row, 0.07, 0.5)
    assert (
        registries[boosters.boosting_parameter_search].current().tag
        == f"depth-{best.max_depth}-rate-{best.rate}"
    )


def test_early_stopping_publishes_best_round(result_of, registries):
    rows = result_of(boosters.boosting_early_stopping).collect()
    [best] = [row for row in rows if row.is_best]
    assert len(rows) == min(best.round_no + 10, 100) and best.watch_log_loss < 0.48
    assert best.watch_n == pytest.approx(0.1 * N_RECORDS, rel=0.2)
    assert (
        len(registries[boosters.boosting_early_stopping].load().stages[0].trees)
        == best.round_no
    )


def test_every_fold_beats_baseline(result_of):
    folds = result_of(forests.forest_cross_validation).collect()
    assert [row.fold_no for row in folds] == [1, 2, 3, 4, 5] and sum(
        row.n for row in folds
    ) == N_RECORDS
    for row in folds:
        assert_metrics_beat_baseline(row, 0.04, 0.54)


def test_log_loss_decreases_with_more_training_data(result_of):
    curve = result_of(forests.forest_learning_curve).collect()
    assert [row.train_rows for row in curve] == sorted(row.train_rows for row in curve)
    assert (
        curve[-1].train_rows + curve[-1].n == N_RECORDS
        and curve[-1].log_loss < curve[0].log_loss
    )
    for row in curve[2:]:
        assert_metrics_beat_baseline(row, 0.05, 0.53)


def test_informative_features_rank_first(result_of):
    ranks = {
        row.feature: row.rank_no
        for row in result_of(forests.forest_feature_importance).collect()
    }
    informative_ranks = (
        ranks["marital_status"],
        ranks["year_education"],
        ranks["capital_gain"],
    )
    assert max(informative_ranks) < min(ranks["sex"], ranks["native_country"])


def test_tuned_thresholds_beat_select_none_and_select_all_baselines(
    spark, medium_dir, result_of
):
    rows_by_scenario = {
        row.scenario_id: row for row in result_of(forests.gain_tuned_forest).collect()
    }
    for scenario_id, gain, cost, _ in gain_scenarios(spark, medium_dir):
        row = rows_by_scenario[scenario_id]
        assert row.gain == row.tp * gain - row.fp * cost
        if 0 < max(gain, cost) <= 3 * min(gain, cost):
            assert row.gain > max(
                0, row.positives * gain - (row.n - row.positives) * cost
            )


def test_champion_challenger_publishes_model_with_lower_loss(
    medium_dir, result_of, registries
):
    stored_model_metrics_sql = f"""
        WITH RECURSIVE {LATEST_ARRIVALS},
        checks AS (
            SELECT record_id, {LABEL} AS label FROM income_checks WHERE income IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY checked_at DESC, check_id DESC) = 1),
        forms AS (
            SELECT * FROM latest JOIN checks USING (record_id) ANTI JOIN census_records USING (record_id)
            WHERE withdrawn IS NOT TRUE AND collected_at >= '2024-05-01'),
        {tree_traversal_ctes("forms", "record_id", "forest_nodes", zero_is_missing=False)}
        SELECT count(*), sum(label)::BIGINT, avg(((p1 > 0.5)::INT = label)::INT), avg({loss(p0="(1 - p1)", p1="p1")})
        FROM (SELECT label, avg(node_value) AS p1
              FROM forms JOIN forest_nodes_ends USING (record_id) GROUP BY record_id, label)"""
    stored, retrained = result_of(serving.retrain_and_challenge).collect()
    assert stored[1:5] == pytest.approx(
        query_rows(medium_dir, stored_model_metrics_sql)[0]
    )
    assert retrained.accuracy > 1 - retrained.positives / retrained.n + 0.04
    winner = retrained if retrained.log_loss < stored.log_loss else stored
    assert [row.model for row in (stored, retrained) if row.publish] == [winner.model]
    assert registries[serving.retrain_and_challenge].current().tag == winner.model
