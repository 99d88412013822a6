"""Tests for training on precomputed feature vectors with custom column names and named hyperparameters."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.forest import RandomForest
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.plans.comparison import score_feature_table, train_on_feature_table

FOREST_SETTINGS = ForestSettings(trees=10)
BOOSTING_SETTINGS = BoostingSettings(rounds=3, max_depth=3, columns_per_tree=1)


def make_training_df(
    spark, columns=("id", "label", "features"), dense=False, flipped=()
):
    """Build training data labelled 1 for mid-range values of the last feature, so one split cannot separate it."""
    vectors = [Vectors.sparse(3, {0: n % 2, 2: n % 9}) for n in range(270)]
    rows = [
        (
            n,
            int(3 <= n % 9 < 6) ^ (n in flipped),
            Vectors.dense(vector.toArray()) if dense else vector,
        )
        for n, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, list(columns))


def test_scores_are_independent_of_column_names_vector_format_and_test_labels(spark):
    baseline = sorted(
        score_feature_table(
            make_training_df(spark),
            ["id"],
            forest=FOREST_SETTINGS,
            boosting=BOOSTING_SETTINGS,
        ).collect()
    )
    assert [row.id for row in baseline] == list(range(270)) and {
        row.width for row in baseline
    } == {3}
    test_ids = {row.id for row in baseline if row.side == "test"}
    assert test_ids == {
        row.id for row in baseline if None not in (row.forest_p1, row.boosting_p1)
    }

    for label_col, features_col in [("prediction", "label"), ("is.high", "all.slots")]:
        variant_df = make_training_df(
            spark, ("id", label_col, features_col), dense=True, flipped=test_ids
        )
        actual = sorted(
            score_feature_table(
                variant_df,
                ["id"],
                label_col,
                features_col,
                FOREST_SETTINGS,
                BOOSTING_SETTINGS,
            ).collect()
        )
        assert [row[2:] for row in actual] == [row[2:] for row in baseline]


def test_hyperparameters_can_be_set_by_name(spark):
    forest = RandomForest().setParams(trees=4)
    assert forest.settings == ForestSettings(trees=4)
    assert (
        forest.fit(make_training_df(spark), {forest.trees: 3}).stages[-1].getNumTrees
        == 3
    )
    assert forest.settings.trees == 4
    with pytest.raises(AttributeError, match="rounds"):
        forest.setParams(rounds=2)


def test_grid_search_finds_required_tree_depth(spark):
    booster = BoostedTrees().setParams(rounds=1, row_share=1, columns_per_tree=1)
    grid = ParamGridBuilder().addGrid(booster.max_depth, [1, 2]).build()
    evaluator = BinaryClassificationEvaluator()
    search = TrainValidationSplit(
        estimator=booster, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    shallow_auc, deep_auc = search.fit(make_training_df(spark)).validationMetrics
    assert shallow_auc < deep_auc == 1


def test_both_models_beat_baseline_on_stored_records(spark, medium_dir):
    scores = train_on_feature_table(spark, medium_dir).toPandas()
    assert list(scores.columns) == [
        "record_id",
        "income",
        "width",
        "side",
        "forest_p1",
        "boosting_p1",
    ]
    test_scores = scores[scores.side == "test"]
    assert scores.record_id.is_unique and 0.27 < len(test_scores) / len(scores) < 0.33
    for p1 in (test_scores.forest_p1, test_scores.boosting_p1):
        assert (
            (p1 > 0.5) == test_scores.income
        ).mean() > 1 - test_scores.income.mean() + 0.05
        assert -np.log(np.where(test_scores.income == 1, p1, 1 - p1)).mean() < 0.53


def test_empty_input_returns_no_scores(spark, empty_dir):
    assert train_on_feature_table(spark, empty_dir).collect() == []
