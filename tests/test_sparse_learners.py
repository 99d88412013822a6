"""Tests for gradient boosting and random forests on high-dimensional sparse vectors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabgrove.census import CENSUS_ROLES
from tabgrove.models import blocks, forest
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.forest import RandomForest, export_forest, node_slots
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.models.slots import slot_name, slot_of
from tabgrove.models.sparse import binning, growth
from tabgrove.models.sparse.table import sparse_table, extract_vector_examples
from tabgrove.operators.thresholds import compute_threshold_curve
from tabgrove.plans.inputs import load_labelled_records
from tabgrove.plans.wide import train_on_wide_vectors
from tabgrove.roles import ColumnRoles
from tests import brute_force
from tests.sql import assert_same_rows, query_rows

N_FEATURES = 12
COLUMN_ROLES = ColumnRoles(continuous=tuple(map(slot_name, range(N_FEATURES))))
BOOSTING_SETTINGS = BoostingSettings(rounds=3, max_depth=5, split_penalty=0.1)
FOREST_SETTINGS = ForestSettings(trees=6, max_depth=4)
LEARNERS = ["booster", "forest"]
SCHEMA = (
    StructType().add("id", "long").add("label", "integer").add("features", VectorUDT())
)


@pytest.fixture(scope="module")
def examples():
    """Return a sparse matrix and its labels, with binary, count, signed and all-zero features and duplicate rows."""
    rng = np.random.default_rng(0)
    matrix = (rng.random((500, N_FEATURES)) < 0.25).astype(float)
    matrix[:, :4] *= rng.integers(1, 9, (500, 4))
    matrix[:, 4], matrix[:, 5] = rng.integers(-3, 4, 500) / 2, 0
    matrix[400:] = matrix[:5].repeat(20, axis=0)
    signal = (
        (matrix[:, 0] > 4) * 2.0 - matrix[:, 4] + matrix[:, 7] - (matrix[:, 1] == 0)
    )
    return matrix, (signal + rng.normal(size=500) > 0).astype(int)


def make_vector_df(spark, matrix, labels, dense=False, stretch=1):
    """Build a DataFrame of labelled vectors. `stretch` multiplies the size and the indices of sparse vectors."""
    sparse_vectors = [
        Vectors.sparse(
            N_FEATURES * stretch, np.flatnonzero(row) * stretch, row[row != 0]
        )
        for row in matrix
    ]
    vectors = map(Vectors.dense, matrix) if dense else sparse_vectors
    return (
        spark.createDataFrame(
            list(zip(range(len(matrix)), labels.tolist(), vectors)), SCHEMA
        )
        .coalesce(2)
        .cache()
    )


def make_column_df(spark, matrix, labels):
    rows = [
        (row_id, label, *row)
        for row_id, (label, row) in enumerate(zip(labels.tolist(), matrix.tolist()))
    ]
    return (
        spark.createDataFrame(rows, ["id", "label", *COLUMN_ROLES.features])
        .coalesce(2)
        .cache()
    )


def fit_tree_nodes(learner, df):
    model = learner.fit(df)
    return (model.stages[-1] if isinstance(model, PipelineModel) else model).nodes


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"missing": None},
        {"missing": 1.0},
        {"columns_per_level": 0.8, "columns_per_node": 0.7, "max_bins": None},
    ],
    ids=str,
)
def test_booster_grows_same_trees_on_vectors_and_columns(spark, examples, changes):
    settings = replace(BOOSTING_SETTINGS, row_share=1, columns_per_tree=0.75, **changes)
    expected = fit_tree_nodes(
        BoostedTrees(COLUMN_ROLES, settings), make_column_df(spark, *examples)
    )
    assert len(expected) > 40
    actual = fit_tree_nodes(
        BoostedTrees(settings=settings), make_vector_df(spark, *examples)
    )
    assert actual == [node._replace(fill_value=0.0) for node in expected]


def test_quantile_bins_match_on_vectors_and_columns(spark, examples):
    matrix = abs(examples[0]) * np.linspace(1, 2, 500)[:, None]
    settings = replace(BOOSTING_SETTINGS, row_share=1, max_bins=5)
    expected = fit_tree_nodes(
        BoostedTrees(COLUMN_ROLES, settings), make_column_df(spark, matrix, examples[1])
    )
    actual = fit_tree_nodes(
        BoostedTrees(settings=settings), make_vector_df(spark, matrix, examples[1])
    )
    assert actual == [node._replace(fill_value=0.0) for node in expected]


def test_forest_matches_brute_force(spark, examples):
    settings = replace(FOREST_SETTINGS, bootstrap=False)
    nodes = fit_tree_nodes(
        RandomForest(settings=settings), make_vector_df(spark, *examples)
    )
    expected = [
        (tree_no, *node)
        for tree_no in range(1, settings.trees + 1)
        for node in brute_force.fit_gini_tree(
            *examples,
            4,
            lambda node_no: node_slots(N_FEATURES, settings.seed, tree_no, [node_no])[
                0
            ],
        )
    ]
    actual = [
        (
            *n[:2],
            *((slot_of(n.feature), n.threshold) if n.feature else (None, None)),
            n.node_value,
        )
        for n in nodes
    ]
    assert len(expected) > 100
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(settings=replace(BOOSTING_SETTINGS, missing=2.0)),
        RandomForest(settings=FOREST_SETTINGS),
    ],
    ids=LEARNERS,
)
def test_trees_are_independent_of_vector_format_block_size_and_search_strategy(
    spark, examples, monkeypatch, learner
):
    expected = fit_tree_nodes(learner, make_vector_df(spark, *examples))
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 70)
    assert (
        fit_tree_nodes(
            learner, make_vector_df(spark, *examples, dense=True).orderBy(F.desc("id"))
        )
        == expected
    )
    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 0)
    monkeypatch.setattr(growth, "MAX_CELLS", 200)
    monkeypatch.setattr(binning, "MAX_SHIPPED_EDGES", 0)
    monkeypatch.setattr(forest, "MAX_OPEN_NODES", 32)
    assert fit_tree_nodes(learner, make_vector_df(spark, *examples)) == expected


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(CENSUS_ROLES, BOOSTING_SETTINGS),
        RandomForest(CENSUS_ROLES, FOREST_SETTINGS),
    ],
    ids=LEARNERS,
)
def test_trees_on_columns_are_independent_of_block_count(
    spark, small_dir, monkeypatch, learner
):
    records_df = load_labelled_records(spark, small_dir)
    expected = fit_tree_nodes(learner, records_df)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 150)
    assert fit_tree_nodes(learner, records_df) == expected


def test_forest_on_columns_matches_forest_on_encoded_vectors(spark, awkward_dir):
    records_df = load_labelled_records(spark, awkward_dir)
    encoder, forest_model = (
        RandomForest(CENSUS_ROLES, FOREST_SETTINGS).fit(records_df).stages
    )
    assert (
        fit_tree_nodes(
            RandomForest(settings=FOREST_SETTINGS), encoder.transform(records_df)
        )
        == forest_model.nodes
    )


def test_out_of_bag_scores_reflect_signal_but_not_overfitted_noise(spark, examples):
    rng = np.random.default_rng(1)
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="p0")
    learner = RandomForest(settings=ForestSettings(trees=40, max_depth=6))
    noise_df = make_vector_df(
        spark, rng.random((300, N_FEATURES)), rng.integers(0, 2, 300)
    )
    model, scores_df = learner.fit_with_out_of_bag(noise_df)
    assert BinaryClassificationEvaluator().evaluate(model.transform(noise_df)) > 0.95
    assert 1 - auc_evaluator.evaluate(scores_df) == pytest.approx(0.5, abs=0.12)

    _, scores_df = learner.fit_with_out_of_bag(make_vector_df(spark, *examples))
    assert 1 - auc_evaluator.evaluate(scores_df) > 0.75 and scores_df.count() < 500
    class_counts = (
        compute_threshold_curve(scores_df, copies="copies")
        .agg(F.sum("positives"), F.sum("negatives"))
        .first()
    )
    assert class_counts == (examples[1].sum(), 500 - examples[1].sum())


def test_memory_and_trees_are_independent_of_vector_size(spark, examples):
    learner = BoostedTrees(
        settings=replace(BOOSTING_SETTINGS, row_share=1, columns_per_tree=1)
    )
    sizes = []
    trees = []
    for stretch in (1, 100_000):
        df = make_vector_df(spark, *examples, stretch=stretch)
        with sparse_table(
            extract_vector_examples(df, "label", "features"), 0.0, 32
        ) as binned_table:
            sizes.append(
                binned_table.blocks.map(
                    lambda block: sum(values.nbytes for values in block.values())
                ).sum()
            )
        nodes = fit_tree_nodes(learner, df)
        trees.append(
            [
                node._replace(feature=node.feature and slot_of(node.feature) // stretch)
                for node in nodes
            ]
        )
    assert sizes[0] == sizes[1] and trees[0] == trees[1]


def test_forest_finds_informative_categories_in_high_cardinality_feature(spark):
    category_id = F.when(F.col("id") < 50_000, F.col("id")).otherwise(F.col("id") % 500)
    df = spark.range(100_000).select(
        category_id.cast("string").alias("word"),
        (category_id < 250).cast("int").alias("label"),
    )
    model = RandomForest(ColumnRoles(categorical=("word",))).fit(df)
    assert model.stages[0].width == 49_999
    assert (
        BinaryClassificationEvaluator().evaluate(export_forest(model).transform(df))
        > 0.9
    )


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(settings=BOOSTING_SETTINGS), RandomForest(settings=FOREST_SETTINGS)],
    ids=LEARNERS,
)
def test_vector_scores_match_column_scores_without_expanding_vectors(
    spark, examples, learner, tmp_path
):
    df = make_vector_df(spark, *examples)
    learner.fit(df).save(str(tmp_path / "model"))
    [model] = PipelineModel.load(str(tmp_path / "model")).stages
    expected_df = type(model)(model.nodes, COLUMN_ROLES).transform(
        make_column_df(spark, *examples)
    )
    output_cols = ["id", "rawPrediction", "probability", "prediction"]
    for vector_df in (df, make_vector_df(spark, *examples, dense=True)):
        assert (
            model.transform(vector_df).select(output_cols).collect()
            == expected_df.select(output_cols).collect()
        )
    assert "slot_" not in model.transform(df)._jdf.queryExecution().toString()


def test_null_vectors_and_nan_are_treated_as_empty_and_invalid_labels_are_ignored(
    spark,
):
    empty_vectors = [
        None,
        Vectors.dense([float("nan"), 0]),
        Vectors.sparse(2, [1], [0.0]),
    ]
    rows = [(n, 0, empty_vectors[n % 3]) for n in range(60)] + [
        (n, 1, Vectors.dense([float("inf"), 1])) for n in range(60, 120)
    ]
    df = spark.createDataFrame(
        [*rows, (120, None, empty_vectors[1]), (121, 7, empty_vectors[2])], SCHEMA
    )
    for learner in (
        BoostedTrees(settings=BOOSTING_SETTINGS),
        RandomForest(settings=FOREST_SETTINGS),
    ):
        model = learner.fit(df)
        scored_rows = model.transform(df).collect()
        assert len({row.p1 for row in scored_rows}) == 2 and all(
            row.prediction == (row.label == 1) for row in scored_rows
        )
        assert model.stages[0].nodes == fit_tree_nodes(learner, df.where("id < 120"))


def test_both_learners_achieve_high_auc_on_wide_census_vectors(spark, medium_dir):
    scores_df = train_on_wide_vectors(spark, medium_dir).cache()
    scores_pdf = scores_df.toPandas()
    one_hot_width_sql = " + ".join(
        f"count(DISTINCT coalesce({name}, 'unknown')) - 1"
        for name in CENSUS_ROLES.categorical
    )
    cross_width_sql = (
        "count(DISTINCT (district_id, coalesce(occupation, 'unknown'))) - 1"
    )
    [(count, width)] = query_rows(
        medium_dir,
        f"SELECT count(*), {one_hot_width_sql} + {cross_width_sql} + 4 FROM census_records",
    )
    assert len(scores_pdf.drop_duplicates(["record_id", "model"])) == len(
        scores_pdf
    ) == 2 * count and set(scores_pdf.width) == {width}
    assert (
        scores_pdf[scores_pdf.side == "train"][
            ["raw0", "raw1", "p0", "p1", "prediction"]
        ]
        .isna()
        .all(axis=None)
    )

    test_pdf = scores_pdf[scores_pdf.side == "test"]
    forest_pdf, booster_pdf = (
        test_pdf[test_pdf.model == name]
        for name in ("random_forest", "gradient_boosting")
    )
    assert np.allclose(forest_pdf.raw0 + forest_pdf.raw1, 200) and np.allclose(
        forest_pdf.p1, forest_pdf.raw1 / 200
    )
    assert (booster_pdf.raw0 == -booster_pdf.raw1).all() and np.allclose(
        booster_pdf.p1, 1 / (1 + np.exp(-booster_pdf.raw1))
    )
    assert (
        np.allclose(test_pdf.p0, 1 - test_pdf.p1)
        and (test_pdf.prediction == (test_pdf.raw1 > test_pdf.raw0)).all()
    )
    assert (
        booster_pdf.prediction == booster_pdf.label
    ).mean() > 1 - booster_pdf.label.mean() + 0.07
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw1", numBins=0)
    for name in set(test_pdf.model):
        assert (
            auc_evaluator.evaluate(
                scores_df.where(f"side = 'test' AND model = '{name}'")
            )
            > 0.8
        )


def test_wide_vector_training_returns_no_scores_for_empty_input(spark, empty_dir):
    assert train_on_wide_vectors(spark, empty_dir).collect() == []
