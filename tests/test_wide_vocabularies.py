"""Test encoding, forest training, leaf refitting and permutation importance with large vocabularies."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions.vectors import sparse_vector
from tabgrove.models import refit
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.diagnostics import slot_permutation_importance
from tabgrove.models.draws import NodeFeatureSampler
from tabgrove.models.forest import RandomForest
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.models.slots import slot_name, slot_of
from tabgrove.models.trees import BoosterModel
from tabgrove.operators.encoding import FEATURES_COL, FeatureEncoder
from tabgrove.operators.evaluation import normalize_scores, report
from tabgrove.plans import wide
from tabgrove.plans.inputs import load_labelled_records
from tabgrove.roles import ColumnRoles
from tabgrove.sources.registry import ModelRegistry
from tests import brute_force
from tests.sql import assert_same_rows

N_FEATURES = 2**31 - 1
ACTIVE_INDICES = np.linspace(0, N_FEATURES - 1, 12).astype(int)
START_INDICES = ACTIVE_INDICES[[0, 1, 2, 3, 8]].tolist()


def make_training_data(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    matrix = (rng.random((n_rows, 12)) < 0.4) * rng.integers(-2, 5, (n_rows, 12))
    matrix[0], matrix[-5:] = 0, matrix[1]
    return matrix, (
        matrix @ np.linspace(-1, 1, 12) + rng.normal(size=n_rows) > 0
    ).astype(int)


def make_vector_df(spark, matrix, labels):
    """Build a DataFrame of labelled sparse vectors, using a null vector for all-zero rows."""
    vectors = [
        (
            Vectors.sparse(N_FEATURES, ACTIVE_INDICES[row != 0], row[row != 0])
            if row.any()
            else None
        )
        for row in matrix
    ]
    rows = list(zip(range(len(matrix)), labels.tolist(), vectors))
    return spark.createDataFrame(rows, ["id", "label", FEATURES_COL]).coalesce(2)


@pytest.fixture(scope="module")
def booster(spark):
    estimator = BoostedTrees(
        settings=BoostingSettings(
            rounds=3, max_depth=3, row_share=1, columns_per_tree=0.8
        )
    )
    return estimator.fit(make_vector_df(spark, *make_training_data(300, 0))).stages[0]


def test_sparse_vector_preserves_doubles_and_omits_zeros_and_nulls(spark):
    values = [0.1 + 0.2, 0.0, None, 5e-324, -math.inf, -1.7976931348623157e308]
    entries = [
        (F.lit(int(slot)), F.lit(value).cast("double"))
        for slot, value in zip(ACTIVE_INDICES, values)
    ]
    populated, empty = (
        spark.range(1)
        .select(sparse_vector(N_FEATURES, entries), sparse_vector(3, []))
        .first()
    )
    assert (populated.size, populated.indices.tolist()) == (
        N_FEATURES,
        ACTIVE_INDICES[[0, 3, 4, 5]].tolist(),
    )
    assert populated.values.tolist() == [
        value for value in values if value
    ] and empty == Vectors.sparse(3, [], [])


def test_encoder_without_slot_names_produces_same_values_after_save_and_load(
    spark, awkward_dir, tmp_path
):
    records = load_labelled_records(spark, awkward_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    train_df = records.where("record_id % 9 = 0")
    registry.publish(
        PipelineModel([FeatureEncoder(CENSUS_ROLES, names_slots=False).fit(train_df)]),
        "encoding",
    )
    named_df = FeatureEncoder(CENSUS_ROLES).fit(train_df).transform(records)
    unnamed_df = registry.load().transform(records)
    assert unnamed_df.columns == named_df.columns and not any(
        field.metadata for field in unnamed_df.schema
    )
    assert (
        unnamed_df.orderBy("record_id").collect()
        == named_df.orderBy("record_id").collect()
    )


@pytest.mark.parametrize(("share", "count"), [(None, 3), (0.01, 1), (0.7, 4), (1, 6)])
def test_nodes_sample_whole_features_uniformly_regardless_of_width(share, count):
    starts = [0, 1, 2, 40, 41, 45]
    nodes = np.arange(1, 2_001)
    sampled = NodeFeatureSampler(50, share, 7, starts)(
        1, nodes.repeat(50), np.tile(np.arange(50), len(nodes))
    ).reshape(-1, 50)
    assert (sampled == sampled[:, starts].repeat(np.diff([*starts, 50]), axis=1)).all()
    assert (sampled[:, starts].sum(axis=1) == count).all()
    assert sampled.mean(axis=0) == pytest.approx(count / 6, abs=0.04)


@pytest.mark.parametrize(("share", "starts"), [(0.5, None), (None, START_INDICES)])
def test_trees_on_max_size_vectors_match_brute_force_search_of_sampled_slots(
    spark, share, starts
):
    matrix, labels = make_training_data(300, 0)
    settings = ForestSettings(
        trees=3, max_depth=4, bootstrap=False, node_share=share, by_feature=bool(starts)
    )
    [forest] = (
        RandomForest(settings=settings, feature_starts=starts)
        .fit(make_vector_df(spark, matrix, labels))
        .stages
    )
    sampler = NodeFeatureSampler(N_FEATURES, share, settings.seed, starts)
    expected = []
    for tree_no in (1, 2, 3):
        candidates = {
            n: np.flatnonzero(sampler(tree_no, np.full(12, n), ACTIVE_INDICES))
            for n in range(1, 16)
        }
        for node_no, column_index, threshold, value in brute_force.fit_gini_tree(
            matrix, labels, 4, candidates.get
        ):
            name = (
                None
                if column_index is None
                else slot_name(ACTIVE_INDICES[column_index])
            )
            expected.append((tree_no, node_no, name, threshold or 0.0, value))
    assert len(expected) > 50
    assert_same_rows(
        [(*node[:3], node.threshold, node.node_value) for node in forest.nodes],
        expected,
    )


def test_forest_finds_predictive_feature_despite_high_cardinality_column(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS serial", "id % 10 AS hours", "int(id % 10 > 6) AS label"
    )
    roles = ColumnRoles(("serial",), ("hours",))
    encoding = FeatureEncoder(roles, names_slots=False).fit(df)
    forest = RandomForest(
        roles, ForestSettings(trees=5, max_depth=2, by_feature=True), encoding
    ).fit(df)
    assert (
        encoding.width == 20_000
        and report(normalize_scores(forest.transform(df))).first().accuracy == 1
    )


def test_invalid_forest_settings_are_rejected(spark):
    for invalid_kwargs in (
        {"node_share": 0},
        {"node_share": 1.5},
        {"min_leaf_rows": 0},
    ):
        with pytest.raises(ValueError, match="node_share"):
            ForestSettings(**invalid_kwargs)
    with pytest.raises(ValueError, match="feature_starts"):
        RandomForest(settings=ForestSettings(by_feature=True)).fit(
            make_vector_df(spark, *make_training_data(9, 0))
        )


def test_refit_on_vectors_matches_refit_on_columns(spark, booster):
    matrix, labels = make_training_data(200, 1)
    vectors_df = make_vector_df(spark, matrix, labels)
    columns_df = spark.createDataFrame(
        np.column_stack([labels, matrix]).tolist(),
        ["label", *map(slot_name, ACTIVE_INDICES)],
    )
    column_model = BoosterModel(booster.nodes, booster.roles)
    leaves = refit.refit_leaves(booster, vectors_df)
    assert_same_rows(leaves, refit.refit_leaves(column_model, columns_df))
    assert_same_rows(
        refit.apply_refitted_leaves(booster, leaves)
        .transform(vectors_df)
        .select("label", "margin")
        .collect(),
        refit.apply_refitted_leaves(column_model, leaves)
        .transform(columns_df)
        .select("label", "margin")
        .collect(),
    )
    assert (
        sum(leaf.n_rows for leaf in leaves) == 3 * 200
        and refit.refit_leaves(booster, vectors_df.limit(0)) == []
    )


@pytest.mark.parametrize(
    "features",
    [
        None,
        {
            "low": range(ACTIVE_INDICES[5]),
            "high": range(ACTIVE_INDICES[5], N_FEATURES),
            "none": (),
        },
    ],
)
def test_permutation_importance_matches_brute_force_over_all_row_pairs(
    spark, booster, features
):
    matrix, labels = make_training_data(12, 2)
    trees = brute_force.group_nodes_by_tree(
        [node._asdict() for node in booster.nodes]
    ).values()

    def predict_margin(row):
        values = dict(zip(map(slot_name, ACTIVE_INDICES), row))
        total = 0
        for tree in trees:
            node = tree[1]
            while (x := values.get(node["feature"])) is not None:
                node = tree[
                    2 * node["node_no"]
                    + int(x > node["threshold"] if x else not node["missing_left"])
                ]
            total += node["node_value"]
        return total

    def permuted_loss(slots):
        is_permuted = [slot in slots for slot in ACTIVE_INDICES.tolist()]
        return fmean(
            brute_force.mean_log_loss(
                labels, map(predict_margin, np.where(is_permuted, row, matrix))
            )
            for row in matrix
        )

    groups = features or {name: [slot_of(name)] for name in booster.tested_features()}
    expected = [
        (name, 12, permuted_loss(()), permuted_loss(slots) - permuted_loss(()))
        for name, slots in groups.items()
    ]
    actual_df = slot_permutation_importance(
        booster, make_vector_df(spark, matrix, labels), ["id"], features, shuffles=99
    )
    assert_same_rows(actual_df.collect(), expected)


def test_permutation_importance_requires_labelled_rows_and_vector_model(spark, booster):
    vectors_df = make_vector_df(spark, *make_training_data(9, 0))
    assert (
        slot_permutation_importance(
            booster, vectors_df.withColumn("label", F.lit(None).cast("int")), ["id"]
        ).collect()
        == []
    )
    assert (
        slot_permutation_importance(
            BoosterModel.of_slots([], FEATURES_COL), vectors_df, ["id"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="reads columns"):
        slot_permutation_importance(BoosterModel([], CENSUS_ROLES), vectors_df, ["id"])


def test_feature_sampling_outperforms_slot_sampling_on_held_out_wide_records(
    spark, medium_dir
):
    reports = {
        row[0]: row for row in wide.wide_forest_draws(spark, medium_dir).collect()
    }
    assert reports["by_feature"].accuracy > reports["by_slot"].accuracy + 0.07
    assert reports["by_feature"].log_loss < reports["by_slot"].log_loss - 0.07


def test_all_wide_features_are_evaluated_on_same_held_out_rows(spark, small_dir):
    rows = wide.wide_permutation_importance(spark, small_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(wide.WIDE_CENSUS.features)
    assert len({(row.n, round(row.base_log_loss, 9)) for row in rows}) == 1
    assert max(row.loss_increase for row in rows) > 0.01
