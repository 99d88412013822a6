from statistics import fmean

import pytest

from tabgrove.census import CENSUS_ROLES
from tabgrove.models import attribution, diagnostics
from tabgrove.models.nodes import NODE_SCHEMA, Node
from tabgrove.models.trees import BoosterModel
from tabgrove.plans import serving, serving_sql
from tabgrove.plans.inputs import load_labelled_records, load_stored_booster
from tabgrove.roles import ColumnRoles
from tabgrove.sources.tables import read_table
from tabgrove.sources.versions import SnapshotTable
from tests import awkward, brute_force
from tests.sql import assert_matches_sql, assert_same_rows


def test_refitted_leaves_match_brute_force(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    expected = brute_force.refit_leaves(
        tables["census_records"], tables["booster_nodes"]
    )
    assert_same_rows(
        serving.booster_leaf_refit(spark, awkward_dir, str(tmp_path)).collect(),
        expected,
    )

    saved_nodes = {
        (n.tree_no, n.node_no): n
        for n in SnapshotTable(spark, str(tmp_path), NODE_SCHEMA).read().collect()
    }
    new_values = {(tree_no, node_no): value for tree_no, node_no, _, value in expected}
    for node in tables["booster_nodes"]:
        node_key = (node["tree_no"], node["node_no"])
        assert (saved_nodes[node_key].feature, saved_nodes[node_key].threshold) == (
            node["feature"],
            node["threshold"],
        )
        assert saved_nodes[node_key].node_value == pytest.approx(
            new_values.get(node_key, 0)
        )


@pytest.mark.parametrize(
    ("records", "shuffles", "tolerance"),
    [
        (60, 60, 1e-9),
        (300, 134, 0.1 * 3 / 300**0.5),
        (300, diagnostics.DEFAULT_SHUFFLES, 3 / 300**0.5),
    ],
)
def test_permutation_importance_matches_mean_over_all_replacement_values(
    spark, tmp_path, records, shuffles, tolerance
):
    tables = awkward.tables()
    rows = tables["census_records"][:records]
    data_dir = awkward.write_tables(tmp_path, tables | {"census_records": rows})
    trees = brute_force.group_nodes_by_tree(tables["booster_nodes"])
    labels = [brute_force.label_of(row) for row in rows]

    def compute_loss(overrides: dict) -> float:
        return brute_force.mean_log_loss(
            labels, [brute_force.margin(row | overrides, trees) for row in rows]
        )

    model = load_stored_booster(spark, data_dir)
    labelled_df = load_labelled_records(spark, data_dir)
    importance_df = diagnostics.permutation_importance(
        model, labelled_df, CENSUS_ROLES, ["record_id"], shuffles=shuffles
    )
    result = {row.feature: row for row in importance_df.collect()}
    assert list(result) == list(CENSUS_ROLES.features)
    for name, row in result.items():
        losses = {
            value: compute_loss({name: value}) for value in {r[name] for r in rows}
        }
        assert (row.n, row.base_log_loss) == pytest.approx((records, compute_loss({})))
        assert row.loss_increase == pytest.approx(
            fmean(losses[r[name]] for r in rows) - compute_loss({}), abs=tolerance
        )


def test_unused_feature_has_zero_importance(spark, tmp_path):
    tables = awkward.tables()
    filtered_nodes = [
        node for node in tables["booster_nodes"] if node["feature"] != "education"
    ]
    data_dir = awkward.write_tables(
        tmp_path, tables | {"booster_nodes": filtered_nodes}
    )
    importances = dict(
        serving.booster_permutation_importance(spark, data_dir)
        .select("feature", "loss_increase")
        .collect()
    )
    assert importances["education"] == 0 and any(importances.values())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (serving.stored_forest_scores, serving_sql.STORED_FOREST_SCORES),
        (serving.stored_booster_scores, serving_sql.STORED_BOOSTER_SCORES),
        (serving.explain_booster_scores, serving_sql.EXPLAIN_BOOSTER_SCORES),
        (serving.stored_models_comparison, serving_sql.STORED_MODELS_COMPARISON),
        (serving.booster_loss_by_round, serving_sql.BOOSTER_LOSS_BY_ROUND),
        (serving.incremental_score_upsert, serving_sql.INCREMENTAL_SCORE_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_handle_models_without_trees(spark, tmp_path, job, statement):
    data_dir = awkward.write_tables(
        tmp_path, awkward.tables() | {"forest_nodes": [], "booster_nodes": []}
    )
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_margins_decompose_into_feature_contributions(spark):
    nodes = [
        Node(
            1,
            1,
            "size",
            fill_value=9.0,
            threshold=5.0,
            missing_left=False,
            node_value=0.5,
        ),
        Node(1, 2, node_value=0.5),
        Node(1, 3, "colour", "red", threshold=0.5, missing_left=True, node_value=1.5),
        Node(1, 6, node_value=1.25),
        Node(1, 7, node_value=0.5),
        Node(2, 1, node_value=-0.25),
        Node(3, 2, node_value=8.0),
    ]
    model = BoosterModel(nodes, ColumnRoles(("colour",), ("size",)))
    df = spark.createDataFrame(
        [(1, "red", 3), (2, "red", None), (3, None, 0)],
        "id int, colour string, size int",
    )
    contributions_df = attribution.explain_margins(model, df, keep=["id"])
    assert contributions_df.columns == [
        "id",
        "base",
        "colour_part",
        "size_part",
        "margin",
        "top_feature",
    ]
    assert sorted(contributions_df.collect()) == [
        (1, 0.25, 0.0, 0.0, 0.25, None),
        (2, 0.25, -1.0, 1.0, 0.25, "colour"),
        (3, 0.25, -0.25, 1.0, 1.0, "size"),
    ]


def test_diagnostics_are_empty_for_empty_input(spark, tmp_path):
    data_dir = awkward.write_tables(tmp_path, awkward.tables() | {"census_records": []})
    for job in (
        serving.booster_leaf_refit,
        serving.booster_permutation_importance,
        serving.booster_loss_by_round,
    ):
        assert job(spark, data_dir).isEmpty()


def test_model_exceeding_max_nodes_is_rejected(spark, awkward_dir):
    nodes_df = read_table(spark, awkward_dir, "booster_nodes")
    with pytest.raises(ValueError, match="at most 10 nodes"):
        BoosterModel.from_table(nodes_df, CENSUS_ROLES, max_nodes=10)
    assert (
        len(BoosterModel.from_table(nodes_df, CENSUS_ROLES, max_nodes=None).nodes)
        == nodes_df.count()
    )
