import pytest
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.models.forest import RandomForest, export_forest, feature_importance
from tabgrove.models.settings import ForestSettings
from tabgrove.operators.evaluation import with_probabilities
from tabgrove.plans import forests, serving
from tabgrove.plans.inputs import load_labelled_records
from tabgrove.sources.registry import ModelRegistry
from tests import awkward, brute_force
from tests.sql import assert_same_rows

SMALL_FOREST = RandomForest(CENSUS_ROLES, ForestSettings(trees=12))


def predict_p1_by_record(model, records_df):
    return dict(
        with_probabilities(model.transform(records_df))
        .select("record_id", "p1")
        .collect()
    )


def test_exported_forest_scores_match_original_model(spark, awkward_dir):
    records_df = load_labelled_records(spark, awkward_dir)
    forest = SMALL_FOREST.fit(records_df)
    exported = export_forest(forest)
    expected = predict_p1_by_record(forest, records_df)
    assert predict_p1_by_record(exported, records_df) == pytest.approx(expected)

    trees = brute_force.group_nodes_by_tree([node._asdict() for node in exported.nodes])
    assert list(trees) == list(range(1, 13))
    for row in awkward.tables()["census_records"]:
        leaf_sum = sum(
            brute_force.find_terminal_node(row, tree, zero_is_missing=False)[
                "node_value"
            ]
            for tree in trees.values()
        )
        assert leaf_sum / 12 == pytest.approx(expected[row["record_id"]])
    for tree in trees.values():
        for node_no, node in tree.items():
            assert (
                (2 * node_no in tree)
                == (2 * node_no + 1 in tree)
                == (node["feature"] is not None)
            )


def test_forest_is_independent_of_row_order(spark, small_dir):
    records_df = load_labelled_records(spark, small_dir)
    shuffled_df = records_df.repartition(7).sortWithinPartitions(F.desc("record_id"))
    assert predict_p1_by_record(
        SMALL_FOREST.fit(records_df), records_df
    ) == predict_p1_by_record(SMALL_FOREST.fit(shuffled_df), records_df)


@pytest.mark.parametrize(
    ("rows", "p1"), [("label = 0", 0), ("label = 1", 1), ("false", 0.5)]
)
def test_single_class_or_empty_training_data_gives_constant_scores(
    spark, awkward_dir, rows, p1
):
    records_df = load_labelled_records(spark, awkward_dir)
    forest = SMALL_FOREST.fit(records_df.where(rows))
    assert set(predict_p1_by_record(forest, records_df).values()) == {p1}
    assert [row.importance for row in feature_importance(spark, forest).collect()] == [
        0
    ] * 11


def test_feature_importance_ranks_predictive_feature_first(spark, awkward_dir):
    records_df = load_labelled_records(spark, awkward_dir).withColumn(
        "label", (F.col("education") == "a").cast("int")
    )
    ranking = feature_importance(spark, SMALL_FOREST.fit(records_df)).collect()
    assert (ranking[0].feature, ranking[0].rank_no) == ("education", 1)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert [(row.slots, row.importance) for row in ranking if row.feature == "sex"] == [
        (0, 0)
    ]


def test_published_forest_scores_every_arrival_once(spark, awkward_dir, tmp_path):
    scores = serving.train_publish_and_score(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    arrivals = {row["arrival_id"]: row for row in awkward.tables()["census_arrivals"]}
    assert_same_rows(
        [row[:2] for row in scores],
        [(key, row["record_id"]) for key, row in arrivals.items()],
    )
    published = export_forest(ModelRegistry(spark, f"{tmp_path}/models").load())
    trees = brute_force.group_nodes_by_tree(
        [node._asdict() for node in published.nodes]
    )
    for score in scores:
        terminal_nodes = [
            brute_force.find_terminal_node(arrivals[score.arrival_id], tree, False)
            for tree in trees.values()
        ]
        assert score.p1 == pytest.approx(
            sum(node["node_value"] for node in terminal_nodes) / 200
        )
        assert score.prediction == (score.p1 > 0.5)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    tables = awkward.tables()
    baseline = forests.forest_holdout_scores(
        spark, awkward.write_tables(tmp_path / "before", tables)
    ).collect()
    holdout_ids = {row.record_id for row in baseline if row.side == "test"}
    relabelled = [
        row | {"income": ">50K"} if row["record_id"] in holdout_ids else row
        for row in tables["census_records"]
    ]
    rescored_df = forests.forest_holdout_scores(
        spark, awkward.write_tables(tmp_path / "after", {"census_records": relabelled})
    )
    assert_same_rows(
        [(row.record_id, *row[2:]) for row in baseline],
        rescored_df.drop("label").collect(),
    )
    assert len(baseline) == 300 and all(
        (row.p1 is None) == (row.side == "train") for row in baseline
    )


def test_regions_of_any_size_are_reported(spark, tmp_path):
    tables = awkward.tables()
    districts = [
        *tables["districts"],
        {"district_id": 50, "district_name": "x", "region_name": "Tiny"},
    ]
    records = [
        *tables["census_records"],
        tables["census_records"][0] | {"record_id": 999, "district_id": 50},
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"districts": districts, "census_records": records}
    )
    regions = {
        row.region_name: row
        for row in forests.regional_forests(spark, data_dir).collect()
    }
    for name, district_ids in {"North": (0, 1), "Süd": (2,), "Tiny": (50,)}.items():
        labels = [
            brute_force.label_of(row)
            for row in records
            if row["district_id"] in district_ids
        ]
        region = regions.pop(name)
        assert (region.records, region.positives) == (len(labels), sum(labels))
        assert (region.log_loss is None) == (name == "Tiny")
    assert not regions


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (forests.forest_holdout_scores, 0),
        (forests.forest_model_export, 200),
        (forests.forest_cross_validation, 5),
        (forests.forest_learning_curve, 4),
        (forests.gain_tuned_forest, 5),
        (forests.regional_forests, 0),
        (serving.train_publish_and_score, 0),
        (serving.retrain_and_challenge, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
