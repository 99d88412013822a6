from statistics import fmean

import pytest

from tabgrove.models import dependence
from tabgrove.models.nodes import Node
from tabgrove.models.trees import BoosterModel
from tabgrove.plans import serving
from tabgrove.plans.inputs import load_labelled_records, load_stored_booster
from tabgrove.roles import ColumnRoles
from tabgrove.sources.tables import read_table
from tests import awkward, brute_force
from tests.sql import assert_same_rows


def brute_force_partial_dependence(
    records: list[dict], forest_nodes: list[dict], booster_nodes: list[dict]
) -> list[tuple]:
    forest = brute_force.group_nodes_by_tree(forest_nodes)
    booster = brute_force.group_nodes_by_tree(booster_nodes)

    def predict_forest_proba(row: dict) -> float:
        return fmean(
            [
                brute_force.find_terminal_node(row, tree, False)["node_value"]
                for tree in forest.values()
            ]
            or [0.5]
        )

    predictors = {
        "random_forest": predict_forest_proba,
        "gradient_boosting": lambda row: brute_force.sigmoid(
            brute_force.margin(row, booster)
        ),
    }
    return [
        (name, *row)
        for name, predict in predictors.items()
        for row in brute_force.partial_dependence(records, predict)
    ]


def test_edge_case_models_match_brute_force(spark, awkward_dir):
    tables = awkward.tables()
    expected = brute_force_partial_dependence(
        tables["census_records"], tables["forest_nodes"], tables["booster_nodes"]
    )
    assert_same_rows(serving.partial_dependence(spark, awkward_dir).collect(), expected)


def test_full_size_models_match_brute_force(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(dependence, "_FEATURES_PER_SWEEP", 4)
    table_names = ("census_records", "forest_nodes", "booster_nodes")
    tables = {
        name: read_table(spark, small_dir, name).toArrow().to_pylist()
        for name in table_names
    }
    tables["census_records"] = tables["census_records"][:15]
    result_df = serving.partial_dependence(
        spark, awkward.write_tables(tmp_path, tables)
    )
    assert_same_rows(
        result_df.collect(), brute_force_partial_dependence(*tables.values())
    )


def test_duplicating_records_doubles_counts_and_preserves_means(spark, small_dir):
    model = load_stored_booster(spark, small_dir)
    records_df = load_labelled_records(spark, small_dir)
    baseline, doubled = (
        dependence.partial_dependence(model, df).collect()
        for df in (records_df, records_df.union(records_df))
    )
    assert_same_rows([(*row[:3], 2 * row.n, row.mean_p1) for row in baseline], doubled)


def test_threshold_at_missing_marker_separates_missing_from_lower_values(spark):
    nodes = [
        Node(1, 1, "x", threshold=0.0, missing_left=False),
        Node(1, 2, node_value=-1),
        Node(1, 3, node_value=1),
    ]
    df = spark.createDataFrame([(-2.0,), (0.0,), (3.0,), (None,)], "x double")
    result_df = dependence.partial_dependence(
        BoosterModel(nodes, ColumnRoles(continuous=("x",))), df
    )
    low = brute_force.sigmoid(-1)
    high = brute_force.sigmoid(1)
    assert dict(result_df.select("value", "mean_p1").collect()) == pytest.approx(
        {-2: low, 0: high, 3: high}
    )


def test_empty_models_predict_one_half_and_empty_input_returns_no_rows(
    spark, empty_dir, tmp_path
):
    empty_models_dir = awkward.write_tables(
        tmp_path, awkward.tables() | {"forest_nodes": [], "booster_nodes": []}
    )
    assert {
        row.mean_p1
        for row in serving.partial_dependence(spark, empty_models_dir).collect()
    } == {0.5}
    assert serving.partial_dependence(spark, empty_dir).collect() == []
