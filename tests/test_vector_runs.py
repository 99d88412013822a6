"""Test early stopping, resuming, comparing and explaining boosters on vectors of Spark's maximum size."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions.values import feature_cross
from tabgrove.models import attribution, runs
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.nodes import Node
from tabgrove.models.settings import BoostingSettings
from tabgrove.models.slots import slot_of
from tabgrove.models.trees import BoosterModel
from tabgrove.operators.evaluation import normalize_scores, report
from tabgrove.operators.splitting import is_train
from tabgrove.plans.boosters import UNWATCHED_SHARE
from tabgrove.plans.inputs import RECORD_KEY, load_labelled_records
from tabgrove.plans.wide import LOCAL_OCCUPATION, wide_boosting_early_stopping
from tabgrove.sources.registry import ModelRegistry

N_FEATURES = 2**31 - 1
SETTINGS = BoostingSettings(
    rounds=4, max_depth=4, row_share=0.8, columns_per_level=0.9, columns_per_node=0.9
)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    slots = np.linspace(0, N_FEATURES - 1, 30).astype(int)
    matrix = (rng.random((600, 30)) < 0.2) * rng.integers(-2, 5, (600, 30))
    matrix[500:] = matrix[:10].repeat(10, axis=0)
    labels = matrix @ rng.normal(size=30) + 2 * rng.normal(size=600) > 0
    features = [
        None,
        *(
            Vectors.sparse(N_FEATURES, slots[row != 0], row[row != 0])
            for row in matrix[1:]
        ),
    ]
    rows = list(zip(range(600), labels.astype(int).tolist(), features))
    return spark.createDataFrame(rows, ["id", "label", "hashed"]).coalesce(2).cache()


@pytest.fixture(scope="module")
def model(vectors):
    return fit_booster(vectors, SETTINGS)


def fit_booster(vectors, settings):
    return BoostedTrees(settings=settings, features_col="hashed").fit(vectors).stages[0]


def test_resumed_run_matches_uninterrupted_run(spark, vectors, model, tmp_path):
    runs.ResumableBoosting(spark, str(tmp_path), "hashed", SETTINGS).run(
        vectors, stop_after=2
    )
    resumed = runs.ResumableBoosting(spark, str(tmp_path), "hashed", SETTINGS)
    with pytest.raises(ValueError, match="other rows"):
        resumed.run(
            vectors.withColumn("hashed", F.when(F.col("id") != 7, F.col("hashed")))
        )
    resumed.run(vectors.orderBy(F.desc("id")))
    history = sorted(resumed.history().collect())
    published = resumed.models.load()
    assert [row.run_no for row in history] == [1, 1, 2, 2]
    assert published.stages[0].nodes == model.nodes and len(model.nodes) > 30
    assert history[-1].log_loss == pytest.approx(
        report(normalize_scores(published.transform(vectors))).first().log_loss
    )


def test_early_stopping_evaluates_validation_rows_without_training_on_them(vectors):
    is_validation = F.col("id") % 4 == 0
    settings = replace(SETTINGS, rounds=40, rate=1.5)
    run = runs.boost_with_early_stopping(
        vectors, "hashed", is_validation, settings, patience=2
    )
    losses = [round_result.watch_log_loss for round_result in run.rounds]
    assert run.best_round == losses.index(min(losses)) + 1 == len(losses) - 2
    metrics = report(
        normalize_scores(run.model.transform(vectors.where(is_validation)))
    ).first()
    assert (metrics.n, metrics.log_loss) == pytest.approx((run.watch_rows, min(losses)))
    assert (
        run.model.nodes
        == fit_booster(
            vectors.where(~is_validation), replace(settings, rounds=run.best_round)
        ).nodes
    )


def test_candidates_trained_together_match_separate_training(vectors, model):
    candidates = runs.boost_candidates(
        vectors, "hashed", [replace(SETTINGS, max_depth=1), SETTINGS]
    )
    assert candidates[0].nodes != candidates[1].nodes == model.nodes


def test_slot_contributions_match_reference_traversal(vectors, model, monkeypatch):
    monkeypatch.setattr(attribution, "MAX_STEPS", 1_000)
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    explanations = attribution.explain_slots(model, vectors, keep=["hashed"]).collect()
    assert len(explanations) == 600
    for row in explanations:
        expected = Counter()
        for node in (node for node in model.nodes if node.node_no == 1):
            while node.feature:
                value = 0 if row.hashed is None else row.hashed[slot_of(node.feature)]
                goes_right = value > node.threshold if value else not node.missing_left
                child = nodes[node.tree_no, 2 * node.node_no + int(goes_right)]
                expected[slot_of(node.feature)] += child.node_value - node.node_value
                node = child
        assert row.parts == pytest.approx(dict(expected))
        assert row.margin == pytest.approx(row.base + expected.total())


def test_explain_slots_has_no_contributions_without_splits_and_rejects_column_models(
    vectors,
):
    for nodes, margin in [([], 0.0), ([Node(1, 1, node_value=0.25)], 0.25)]:
        explanations_df = attribution.explain_slots(
            BoosterModel.of_slots(nodes, "hashed"), vectors
        )
        assert explanations_df.first() == (margin, {}, margin)
    with pytest.raises(ValueError, match="reads columns"):
        attribution.explain_slots(BoosterModel([], CENSUS_ROLES), vectors)


def test_published_wide_model_has_best_validation_loss(spark, small_dir, tmp_path):
    [best] = (
        wide_boosting_early_stopping(spark, small_dir, str(tmp_path))
        .where("is_best")
        .collect()
    )
    validation_df = load_labelled_records(spark, small_dir, keep=["district_id"]).where(
        ~is_train(RECORD_KEY, UNWATCHED_SHARE)
    )
    validation_df = validation_df.withColumn(
        LOCAL_OCCUPATION, feature_cross(F.col("district_id"), F.col("occupation"))
    )
    metrics = report(
        normalize_scores(
            ModelRegistry(spark, str(tmp_path)).load().transform(validation_df)
        )
    ).first()
    assert (metrics.n, metrics.log_loss) == pytest.approx(
        (best.watch_n, best.watch_log_loss)
    )
