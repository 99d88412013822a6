"""Tests that the training jobs learn a known labelling rule from small, dirty synthetic tables."""

from functools import partial

import pytest

from tabgrove.plans import boosters, comparison, forests, serving, steps
from tests import awkward, brute_force
from tests.background import started

TABLES = awkward.make_learnable_tables()
INFORMATIVE_FEATURES = {"education", "hours_per_week"}

# The majority-class baseline is under 70% accurate; the true labelling rule reaches about 97%.
MIN_ACCURACY = 0.85

REPORTING_JOBS = (
    comparison.census_income_comparison,
    comparison.compare_models,
    forests.forest_holdout_report,
    forests.regional_forests,
)
SCORING_JOBS = (forests.forest_holdout_scores, steps.forest_score, steps.boosting_score)
OTHER_JOBS = (
    boosters.boosting_early_stopping,
    forests.forest_model_export,
    forests.forest_feature_importance,
    forests.gain_tuned_forest,
    serving.train_publish_and_score,
    serving.retrain_and_challenge,
    steps.forest_train,
    steps.boosting_train,
    steps.boosting_missing_values,
)


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = awkward.write_tables(tmp_path_factory.mktemp("learnable"), TABLES)
    with started(
        spark,
        {
            job: partial(job, spark, data_dir)
            for job in (*REPORTING_JOBS, *SCORING_JOBS, *OTHER_JOBS)
        },
    ) as futures:
        yield lambda job: futures[job].result().collect()


def accuracy(pairs) -> float:
    pairs = list(pairs)
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


@pytest.mark.parametrize("job", REPORTING_JOBS)
def test_reported_accuracy_beats_baseline(rows_of, job):
    assert rows_of(job) and all(
        row.accuracy > row.majority_baseline + 0.1 for row in rows_of(job)
    )


@pytest.mark.parametrize("job", SCORING_JOBS)
def test_holdout_scores_exceed_min_accuracy(rows_of, job):
    scores = [row for row in rows_of(job) if row.p1 is not None]
    assert len(scores) == pytest.approx(450, abs=60)
    assert all(
        row.p0 + row.p1 == pytest.approx(1) and row.prediction == (row.p1 > 0.5)
        for row in scores
    )
    assert accuracy((row.label, row.prediction) for row in scores) > MIN_ACCURACY


def test_exported_forest_is_accurate_with_reference_traversal(rows_of):
    trees = brute_force.group_nodes_by_tree(
        [row.asDict() for row in rows_of(forests.forest_model_export)]
    )
    assert (
        list(trees) == list(range(1, 201))
        and max(max(tree) for tree in trees.values()) < 64
    )

    def predict(record: dict) -> bool:
        return (
            sum(
                brute_force.find_terminal_node(record, tree, False)["node_value"]
                for tree in trees.values()
            )
            > 100
        )

    labels_by_id = {
        row["record_id"]: brute_force.label_of(row) for row in TABLES["income_checks"]
    }
    assert (
        accuracy(
            (labels_by_id[record["record_id"]], predict(record))
            for record in TABLES["census_arrivals"]
        )
        > MIN_ACCURACY
    )


def test_published_forest_is_accurate_on_unseen_records(rows_of):
    labels_by_id = {
        row["record_id"]: brute_force.label_of(row) for row in TABLES["income_checks"]
    }
    scores = rows_of(serving.train_publish_and_score)
    assert (
        accuracy((labels_by_id[row.record_id], row.prediction) for row in scores)
        > MIN_ACCURACY
    )


def test_retrained_forest_replaces_random_stored_model(rows_of):
    stored, retrained = rows_of(serving.retrain_and_challenge)
    assert retrained.accuracy > MIN_ACCURACY and (
        stored.publish,
        retrained.publish,
    ) == (False, True)


def test_informative_features_rank_first(rows_of):
    assert {
        row.feature
        for row in rows_of(forests.forest_feature_importance)
        if row.rank_no <= 2
    } == INFORMATIVE_FEATURES
    assert min(rows_of(steps.boosting_train)).root_feature in INFORMATIVE_FEATURES
    assert (
        max(
            rows_of(steps.boosting_missing_values), key=lambda row: row.missing_left
        ).feature
        == "hours_per_week"
    )


@pytest.mark.parametrize(
    ("job", "trees", "depth"),
    [(steps.forest_train, 200, 5), (steps.boosting_train, 100, 10)],
)
def test_trees_are_full_binary_trees_within_max_depth(rows_of, job, trees, depth):
    assert sorted(row.tree_no for row in rows_of(job)) == list(range(1, trees + 1))
    assert all(
        row.nodes == 2 * row.leaves - 1 and row.leaves <= 2**row.depth <= 2**depth
        for row in rows_of(job)
    )


def test_tuned_threshold_achieves_most_of_max_gain(rows_of):
    equal_cost_row = next(
        row for row in rows_of(forests.gain_tuned_forest) if row.scenario_id == 1
    )
    assert (
        equal_cost_row.gain
        == equal_cost_row.tp - equal_cost_row.fp
        > 0.8 * equal_cost_row.positives
    )


def test_boosting_stops_early_after_convergence(rows_of):
    rounds = rows_of(boosters.boosting_early_stopping)
    [best] = [row for row in rounds if row.is_best]
    assert best.watch_log_loss < 0.25 and len(rounds) == best.round_no + 10
