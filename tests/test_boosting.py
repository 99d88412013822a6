from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.models import growth, runs
from tabgrove.models.boosting import BoostedTrees, training_set
from tabgrove.models.forest import RandomForest
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.operators.encoding import FeatureEncoder
from tabgrove.operators.evaluation import normalize_scores, report
from tabgrove.plans import boosters
from tabgrove.plans.inputs import load_labelled_records
from tabgrove.roles import ColumnRoles
from tabgrove.sources.tables import read_table
from tests import brute_force
from tests.sql import assert_same_rows

SINGLE_FEATURE_ROLES = ColumnRoles(continuous=("x",))
STUMP_SETTINGS = replace(boosters.EXACT, rounds=1, max_depth=1)
FEW_ROUNDS_SETTINGS = BoostingSettings(rounds=4, max_depth=6)


def read_table_rows(spark, data_dir, table_name="census_records"):
    return read_table(spark, data_dir, table_name).toArrow().to_pylist()


def make_step_function_df(spark, extra_rows=()):
    rows = [(float(x), int(x >= 5)) for x in range(1, 9)]
    return spark.createDataFrame([*rows, *extra_rows], "x double, label int")


def test_stump_splits_step_function_at_class_boundary(spark):
    root, left, right = (
        BoostedTrees(SINGLE_FEATURE_ROLES, STUMP_SETTINGS)
        .fit(make_step_function_df(spark))
        .nodes
    )
    assert (root.feature, root.threshold) == ("x", 4)
    assert (left.node_value, right.node_value) == pytest.approx((-0.3, 0.3))


def test_split_gain_must_exceed_split_penalty(spark):
    [root] = (
        BoostedTrees(SINGLE_FEATURE_ROLES, replace(STUMP_SETTINGS, split_penalty=2.5))
        .fit(make_step_function_df(spark))
        .nodes
    )
    assert (root.feature, root.node_value) == (None, 0)


@pytest.mark.parametrize("marker", [0.0, -1.0])
def test_missing_values_follow_learned_default_direction(spark, marker):
    df = make_step_function_df(spark, [(marker, 1), (marker, 1)])
    model = BoostedTrees(
        SINGLE_FEATURE_ROLES, replace(STUMP_SETTINGS, missing=marker)
    ).fit(df)
    assert (model.nodes[0].threshold, model.nodes[0].missing_left) == (4, False)
    p1_by_x = {row.x: row.p1 for row in model.transform(df).collect()}
    assert (p1_by_x[1], p1_by_x[8], p1_by_x[marker]) == pytest.approx(
        (0.425557, 0.589040, 0.589040), abs=1e-6
    )


def test_zero_is_not_treated_as_missing_without_marker(spark):
    df = make_step_function_df(spark, [(0.0, 1), (0.0, 1)])
    model = BoostedTrees(
        SINGLE_FEATURE_ROLES, replace(STUMP_SETTINGS, missing=None, split_penalty=0)
    ).fit(df)
    p1_by_x = {row.x: row.p1 for row in model.transform(df).collect()}
    assert p1_by_x[0] == p1_by_x[1] < p1_by_x[8]


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_first_tree_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.fit_first_tree(read_table_rows(spark, data_dir))
    assert len(expected) > 10
    assert_same_rows(boosters.boosting_first_tree(spark, data_dir).collect(), expected)


def test_first_tree_matches_brute_force_with_join_based_encoding(
    spark, awkward_dir, as_if_large
):
    expected = brute_force.fit_first_tree(read_table_rows(spark, awkward_dir))
    assert_same_rows(
        boosters.boosting_first_tree(spark, awkward_dir).collect(), expected
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_stumps_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.fit_stumps(read_table_rows(spark, data_dir), rounds=100)
    assert_same_rows(boosters.boosted_stumps(spark, data_dir).collect(), expected)


def test_trees_are_independent_of_partitioning_and_execution_strategy(
    spark, small_dir, monkeypatch
):
    records_df = load_labelled_records(spark, small_dir)
    estimator = BoostedTrees(
        CENSUS_ROLES,
        replace(
            FEW_ROUNDS_SETTINGS, rounds=2, columns_per_level=0.8, columns_per_node=0.8
        ),
    )
    nodes_with_subtree_tasks = estimator.fit(records_df).nodes
    assert len(nodes_with_subtree_tasks) > 20
    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 0)
    assert estimator.fit(records_df.repartition(5)).nodes == nodes_with_subtree_tasks
    monkeypatch.setattr(growth, "MAX_COLLECTED_CELLS", 0)
    assert (
        estimator.fit(records_df.orderBy(F.desc("record_id"))).nodes
        == nodes_with_subtree_tasks
    )


def test_exact_tree_matches_brute_force_when_feature_is_split_across_tasks(
    spark, awkward_dir, monkeypatch
):
    for name, value in {
        "MAX_SUBTREE_ROWS": 0,
        "MAX_COLLECTED_CELLS": 0,
        "PIECE_BINS": 2,
    }.items():
        monkeypatch.setattr(growth, name, value)
    expected = brute_force.fit_first_tree(read_table_rows(spark, awkward_dir))
    assert_same_rows(
        boosters.boosting_first_tree(spark, awkward_dir).collect(), expected
    )


def test_estimators_support_custom_label_column_and_feature_vector(spark, tmp_path):
    rows = [
        (n, int(n % 9 >= 5), Vectors.sparse(3, {0: n % 2, 2: n % 9}))
        for n in range(180)
    ]
    df = spark.createDataFrame(rows, ["id", "income", "features"])
    estimators = {
        "booster": BoostedTrees(
            settings=replace(FEW_ROUNDS_SETTINGS, columns_per_tree=1),
            label_col="income",
        ),
        "forest": RandomForest(None, ForestSettings(trees=30), label_col="income"),
    }
    for name, estimator in estimators.items():
        estimator.fit(df).save(str(tmp_path / name))
        scored_df = PipelineModel.load(str(tmp_path / name)).transform(df)
        assert report(normalize_scores(scored_df, label="income")).first().accuracy == 1


def test_resume_rejects_changed_training_data(spark, tmp_path):
    trainer = runs.ResumableBoosting(
        spark, str(tmp_path), SINGLE_FEATURE_ROLES, replace(STUMP_SETTINGS, rounds=2)
    )
    trainer.run(make_step_function_df(spark), stop_after=1)
    with pytest.raises(ValueError, match="other rows"):
        trainer.run(make_step_function_df(spark).replace(8.0, 9.0, "x"))
    trainer.run(make_step_function_df(spark).orderBy(F.desc("x")))
    assert trainer.history().count() == 2


def test_training_loss_matches_exported_model_loss(spark, awkward_dir):
    records_df = load_labelled_records(spark, awkward_dir)
    settings = replace(FEW_ROUNDS_SETTINGS, max_bins=4, row_share=0.9)
    with training_set(
        records_df, FeatureEncoder(CENSUS_ROLES).fit(records_df), settings
    ) as train_set:
        rounds = list(train_set.boost(settings, measure_loss=True))
        model = train_set.model(rounds)
    rows = read_table_rows(spark, awkward_dir)
    trees = brute_force.group_nodes_by_tree([n._asdict() for n in model.nodes])
    expected_loss = brute_force.mean_log_loss(
        map(brute_force.label_of, rows), [brute_force.margin(r, trees) for r in rows]
    )
    assert rounds[-1].train_log_loss == pytest.approx(expected_loss)
    assert report(
        normalize_scores(model.transform(records_df))
    ).first().log_loss == pytest.approx(expected_loss)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(
        (F.col("id") % 2 + 1.0).alias("x"), (F.col("id") % 2).alias("label")
    )
    settings = replace(STUMP_SETTINGS, row_share=0.4)
    with training_set(
        df, FeatureEncoder(SINGLE_FEATURE_ROLES).fit(df), settings
    ) as train_set:
        [first_round] = train_set.boost(settings)
    assert train_set.pattern_count == 2
    assert [node.rows for node in first_round.nodes] == pytest.approx(
        [12_000, 6_000, 6_000], rel=0.05
    )


def test_evicted_blocks_are_recomputed_deterministically(spark, small_dir):
    records_df = load_labelled_records(spark, small_dir)
    settings = replace(FEW_ROUNDS_SETTINGS, rounds=28, max_depth=2)
    with training_set(
        records_df, FeatureEncoder(CENSUS_ROLES).fit(records_df), settings
    ) as train_set:
        baseline_rounds = list(train_set.boost(settings))
        rounds_with_eviction = []
        for round_result in train_set.boost(settings):
            rounds_with_eviction.append(round_result)
            if round_result.round_no in (7, 26):
                for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                    cached_rdd.unpersist(True)
    assert rounds_with_eviction == baseline_rounds


def test_resumed_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    records_df = load_labelled_records(spark, small_dir)
    settings = replace(FEW_ROUNDS_SETTINGS, rounds=7)
    uninterrupted = runs.ResumableBoosting(
        spark, f"{tmp_path}/whole", CENSUS_ROLES, settings, save_every=4
    )
    uninterrupted.run(records_df)
    interrupted = runs.ResumableBoosting(
        spark, f"{tmp_path}/stopped", CENSUS_ROLES, settings, save_every=2
    )
    interrupted.run(records_df, stop_after=3)
    assert interrupted.models.current() is None
    resumed = runs.ResumableBoosting(
        spark, f"{tmp_path}/stopped", CENSUS_ROLES, settings
    )
    resumed.run(records_df)

    history = sorted(resumed.history().collect())
    assert [row.run_no for row in history] == [1, 1, 1, 2, 2, 2, 2]
    assert [row.log_loss for row in history] == [
        row.log_loss for row in sorted(uninterrupted.history().collect())
    ]
    assert (
        resumed.models.load().stages[0].nodes
        == uninterrupted.models.load().stages[0].nodes
    )
    with pytest.raises(ValueError, match="other settings"):
        runs.ResumableBoosting(
            spark, f"{tmp_path}/stopped", CENSUS_ROLES, replace(settings, rate=0.1)
        ).run(records_df)


def test_early_stopping_truncates_model_to_best_round(spark, small_dir):
    records_df = load_labelled_records(spark, small_dir)
    is_validation = F.col("record_id") % 5 == 0
    result = runs.boost_with_early_stopping(
        records_df, CENSUS_ROLES, is_validation, BoostingSettings(rate=0.8), patience=3
    )
    losses = [round_result.watch_log_loss for round_result in result.rounds]
    assert (
        result.best_round
        == losses.index(min(losses)) + 1
        == len(losses) - 3
        == len(result.model.trees)
    )
    validation_metrics = report(
        normalize_scores(result.model.transform(records_df.where(is_validation)))
    ).first()
    assert (validation_metrics.n, validation_metrics.log_loss) == pytest.approx(
        (result.watch_rows, min(losses))
    )


def test_boost_candidates_matches_individual_fit(spark, small_dir):
    records_df = load_labelled_records(spark, small_dir)
    candidates = [
        replace(FEW_ROUNDS_SETTINGS, rate=0.1),
        replace(FEW_ROUNDS_SETTINGS, max_depth=2),
    ]
    models = runs.boost_candidates(records_df, CENSUS_ROLES, candidates)
    assert (
        models[1].nodes
        == BoostedTrees(CENSUS_ROLES, candidates[1]).fit(records_df).nodes
        != models[0].nodes
    )


def test_pipeline_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    records_df = load_labelled_records(spark, awkward_dir)
    pipeline_model = Pipeline(
        stages=[BoostedTrees(CENSUS_ROLES, FEW_ROUNDS_SETTINGS)]
    ).fit(records_df)
    pipeline_model.save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    before_df, after_df = (
        model.transform(records_df).select("record_id", "p1")
        for model in (pipeline_model, loaded_model)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_empty_input_produces_zero_valued_single_leaf_trees(spark, empty_dir):
    model = BoostedTrees(CENSUS_ROLES, FEW_ROUNDS_SETTINGS).fit(
        load_labelled_records(spark, empty_dir)
    )
    assert [(node.node_no, node.node_value) for node in model.nodes] == [
        (1, 0)
    ] * FEW_ROUNDS_SETTINGS.rounds


@pytest.mark.parametrize(
    "wrong", [{"row_share": 0}, {"columns_per_tree": 1.5}, {"max_depth": 0}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)
