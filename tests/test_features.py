"""Tests for data cleaning, feature encoding and train/test splitting."""

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.operators import cleaning
from tabgrove.operators.encoding import FeatureEncoder
from tabgrove.operators.splitting import (
    fold_no,
    is_in_sample,
    is_train,
    split,
    with_row_key,
)
from tabgrove.plans import preparation, steps
from tabgrove.plans.inputs import load_labelled_records
from tabgrove.roles import ColumnRoles
from tabgrove.sources.csv import read_csv
from tabgrove.sources.tables import read_table

# Synthetic CSV with a dotted column name, a misspelt target value and missing values.
DIRTY_CSV = "id,colour,size.cm,weight,outcome\n1,red,1,10,no\n2,red,2,?,yes\n3,blue,3,30,no\n4,,10,20,No\n5,?,,40,\n"
DIRTY_ROLES = ColumnRoles(
    ("colour",),
    ("size", "weight"),
    target="outcome",
    negative="no",
    renamed={"size.cm": "size"},
)


@pytest.fixture
def dirty(spark, tmp_path):
    (tmp_path / "dirty.csv").write_text(DIRTY_CSV)
    return read_csv(spark, str(tmp_path / "dirty.csv"))


def collect_feature_vectors(encoded_df, key_col="id"):
    return {
        row[key_col]: list(row.features.toArray())
        for row in encoded_df.select(key_col, "features").collect()
    }


def test_dirty_csv_is_converted_to_labels_and_feature_vectors(dirty):
    assert [dtype for _, dtype in dirty.dtypes] == [
        "int",
        "string",
        "int",
        "string",
        "string",
    ]
    cleaned_df = cleaning.clean(dirty, DIRTY_ROLES, ["id"])
    assert [row.label for row in cleaned_df.orderBy("id").collect()] == [0, 1, 0, 1, 1]
    assert collect_feature_vectors(
        FeatureEncoder(DIRTY_ROLES).fit(cleaned_df).transform(cleaned_df)
    ) == {
        1: [1, 0, 0, 1, 10],
        2: [1, 0, 0, 2, 25],
        3: [0, 0, 1, 3, 30],
        4: [0, 0, 0, 10, 20],
        5: [0, 1, 0, 4, 40],
    }


def test_binarize_label_can_preserve_null_targets(dirty):
    labelled_df = cleaning.binarize_label(dirty, "outcome", "no", null_as=None)
    assert [row.label for row in labelled_df.orderBy("id").collect()] == [
        0,
        1,
        0,
        1,
        None,
    ]


def test_unseen_category_encodes_as_zeros_or_raises_if_configured(dirty):
    cleaned_df = cleaning.clean(dirty, DIRTY_ROLES, ["id"])
    train_df = cleaned_df.where("id <= 3")
    unseen_df = cleaned_df.where("id = 5")
    assert collect_feature_vectors(
        FeatureEncoder(DIRTY_ROLES, drop_last=False).fit(train_df).transform(unseen_df)
    ) == {5: [0, 0, 2, 40]}
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Unseen category in colour"
    ):
        FeatureEncoder(DIRTY_ROLES, unseen="error").fit(train_df).transform(
            unseen_df
        ).collect()


def test_min_count_excludes_rare_categories(dirty):
    cleaned_df = cleaning.clean(dirty, DIRTY_ROLES, ["id"])
    encoded_df = (
        FeatureEncoder(DIRTY_ROLES, drop_last=False, min_count=2)
        .fit(cleaned_df)
        .transform(cleaned_df)
    )
    assert {
        key: vector[:-2] for key, vector in collect_feature_vectors(encoded_df).items()
    } == {1: [1], 2: [1], 3: [0], 4: [0], 5: [0]}


def test_encoder_matches_spark_ml_stages_after_save_and_load(
    spark, small_dir, tmp_path
):
    records_df = load_labelled_records(spark, small_dir)
    indexed_cols, encoded_cols, imputed_cols = (
        [f"{name}_{suffix}" for name in names]
        for names, suffix in (
            (CENSUS_ROLES.categorical, "i"),
            (CENSUS_ROLES.categorical, "e"),
            (CENSUS_ROLES.continuous, "m"),
        )
    )
    reference_pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=CENSUS_ROLES.categorical, outputCols=indexed_cols),
            OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols),
            Imputer(inputCols=CENSUS_ROLES.continuous, outputCols=imputed_cols),
            VectorAssembler(
                inputCols=encoded_cols + imputed_cols, outputCol="features"
            ),
        ]
    )
    Pipeline(stages=[FeatureEncoder(CENSUS_ROLES)]).fit(records_df).save(
        f"{tmp_path}/encoding"
    )
    loaded_model = PipelineModel.load(f"{tmp_path}/encoding")
    expected = collect_feature_vectors(
        reference_pipeline.fit(records_df).transform(records_df), "record_id"
    )
    assert (
        collect_feature_vectors(loaded_model.transform(records_df), "record_id")
        == expected
    )


def test_pipeline_is_fitted_on_training_split_only(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "census_records")
    train_mean = (
        records_df.where(is_train(["record_id"]))
        .agg(F.avg("hours_per_week"))
        .first()[0]
    )
    slots_df = steps.feature_pipeline(spark, awkward_dir)
    last_slot_df = slots_df.where(
        F.col("slot") == slots_df.agg(F.max("slot")).first()[0]
    )
    imputed_rows = last_slot_df.join(
        records_df.where("hours_per_week IS NULL"), "record_id"
    ).collect()
    assert {row.side for row in imputed_rows} == {"train", "test"}
    assert [row.slot_value for row in imputed_rows] == pytest.approx(
        [train_mean] * len(imputed_rows)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_median_imputation_fills_only_missing_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    joined_df = preparation.impute_median(spark, data_dir).join(
        read_table(spark, data_dir, "census_records"), "record_id"
    )
    joined_df = joined_df.toPandas()
    assert (
        joined_df.filled == joined_df[list(CENSUS_ROLES.continuous)].isna().sum(axis=1)
    ).all()
    for name in CENSUS_ROLES.continuous:
        non_null = joined_df[name].dropna()
        imputed = joined_df[f"{name}_imputed"]
        [fill_value] = set(imputed[joined_df[name].isna()])
        assert (imputed[non_null.index] == non_null).all()
        assert fill_value in set(non_null) if len(non_null) else fill_value == 0
        assert (
            max((non_null < fill_value).sum(), (non_null > fill_value).sum())
            <= 0.501 * len(non_null) + 1
        )


def test_split_is_unbiased_and_deterministic(spark, medium_dir):
    assignments = preparation.train_test_split(spark, medium_dir).toPandas()
    ids = assignments.record_id
    for mask in (
        assignments.label == 0,
        assignments.label == 1,
        ids % 2 == 0,
        ids < ids.median(),
    ):
        assert (assignments.side[mask] == "train").mean() == pytest.approx(
            0.7, abs=2 / np.sqrt(mask.sum())
        )
    subset_df = (
        load_labelled_records(spark, medium_dir)
        .where("record_id % 3 = 0")
        .repartition(7)
        .where(is_train(["record_id"]))
    )
    expected = assignments[
        (assignments.record_id % 3 == 0) & (assignments.side == "train")
    ]
    assert {row.record_id for row in subset_df.collect()} == set(expected.record_id)


def test_duplicate_rows_without_key_are_split_independently(spark):
    train_df, test_df = split(
        with_row_key(spark.range(5000).select(F.lit("same").alias("value"))),
        ["row_key"],
    )
    assert train_df.count() == 5000 - test_df.count() == pytest.approx(3500, abs=150)


def test_folds_and_samples_are_independent_of_split(spark):
    train_df = spark.range(50_000).where(is_train(["id"]))
    sampling_cols = {
        "fold": fold_no(["id"], 5),
        "few": is_in_sample(["id"], 0.1),
        "many": is_in_sample(["id"], 0.5),
    }
    assignments = train_df.withColumns(sampling_cols).toPandas()
    assert assignments.fold.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(1, 6), 0.2), abs=0.01
    )
    assert (assignments.few.mean(), assignments.many.mean()) == pytest.approx(
        (0.1, 0.5), abs=0.01
    )
    assert assignments.many[assignments.few].all()
