"""Each step of the end-to-end pipeline as a standalone job, for inspecting its effect on the census data."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.functions.probability import CONFUSION_CELLS
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.forest import RandomForest, export_forest
from tabgrove.models.nodes import describe_trees, count_missing_directions
from tabgrove.operators import cleaning, encoding, evaluation, profiling
from tabgrove.operators.encoding import FEATURES_COL, FeatureEncoder
from tabgrove.operators.splitting import split, with_train_test_split
from tabgrove.plans.inputs import (
    MODEL_KEY,
    RECORD_KEY,
    load_csv_fields,
    load_labelled_records,
    load_score_log,
)
from tabgrove.roles import LABEL
from tabgrove.runtime import broadcast_if_small, repartition_if_needed
from tabgrove.sources.csv import with_inferred_types
from tabgrove.sources.tables import read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five records with the lowest IDs."""
    return profiling.preview(_load_records(spark, data_dir), RECORD_KEY)


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred schema of the CSV data."""
    typed_df = with_inferred_types(load_csv_fields(spark, data_dir), CSV_HEADER)
    return profiling.describe_schema(typed_df.drop("line_id", "file_id", "line_no"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records."""
    return _load_records(spark, data_dir).agg(F.count("*").alias("n"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV fields, with the dotted name `education.num` replaced."""
    return cleaning.rename_columns(
        load_csv_fields(spark, data_dir), CENSUS_ROLES.renamed
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sampling weight column, which no model uses."""
    return cleaning.drop_columns(_load_records(spark, data_dir), CENSUS_ROLES.dropped)


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw income and the binary label derived from it."""
    labelled_df = cleaning.binarize_label(
        _load_records(spark, data_dir), CENSUS_ROLES.target, CENSUS_ROLES.negative
    )
    return labelled_df.select(*RECORD_KEY, CENSUS_ROLES.target, LABEL)


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical columns with nulls replaced by `unknown`."""
    filled_df = cleaning.fill_categoricals(
        _load_records(spark, data_dir), CENSUS_ROLES.categorical
    )
    return filled_df.select(*RECORD_KEY, *CENSUS_ROLES.categorical)


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the continuous CSV fields to double; non-numeric values become null."""
    numeric_df = cleaning.cast_numerics(
        rename_columns(spark, data_dir), CENSUS_ROLES.continuous
    )
    return numeric_df.select("line_id", *CENSUS_ROLES.continuous)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's one-hot index per categorical feature, or null for the dropped least frequent category."""
    records_df = _load_records(spark, data_dir)
    encoder_model = FeatureEncoder(CENSUS_ROLES).fit(records_df)
    encoded_df = encoder_model.one_hot_encode(
        encoder_model.index_and_impute(records_df)
    )
    positions = [
        (
            F.get(F.unwrap_udt(f"{name}_encoded")["indices"], 0)
            if encoder_model.slot_counts[name]
            else F.lit(None)
        )
        for name in CENSUS_ROLES.categorical
    ]
    position_cols = [
        p.cast("int").alias(f"{name}_position")
        for p, name in zip(positions, CENSUS_ROLES.categorical)
    ]
    return encoded_df.select(*RECORD_KEY, *position_cols)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero slots of each record's feature vector, with each slot's feature and category."""
    records_df = _load_records(spark, data_dir)
    encoder_model = FeatureEncoder(CENSUS_ROLES).fit(records_df)
    slots_df = encoding.explode_nonzero_slots(
        encoder_model.transform(records_df).select(*RECORD_KEY, FEATURES_COL)
    )
    joined_df = slots_df.join(broadcast_if_small(encoder_model.slots()), "slot")
    return joined_df.select(*RECORD_KEY, "slot", "feature", "category", "slot_value")


def feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Spark ML pipeline on the training set only and return the non-zero slots of all records."""
    records_df = with_train_test_split(_load_records(spark, data_dir), RECORD_KEY)
    pipeline = Pipeline(stages=[FeatureEncoder(CENSUS_ROLES)]).fit(
        records_df.where(F.col("side") == "train")
    )
    return encoding.explode_nonzero_slots(
        pipeline.transform(records_df).select(*RECORD_KEY, "side", FEATURES_COL)
    )


def select_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input and summarise each feature vector by its size and sum."""
    records_df = load_labelled_records(spark, data_dir)
    input_df = encoding.select_model_input(
        FeatureEncoder(CENSUS_ROLES).fit(records_df).transform(records_df), RECORD_KEY
    )
    slot_sum = F.aggregate(
        F.unwrap_udt(FEATURES_COL)["values"], F.lit(0.0), lambda acc, x: acc + x
    )
    width = encoding.vector_width(F.col(FEATURES_COL))
    return input_df.select(
        *RECORD_KEY, LABEL, width.alias("width"), slot_sum.alias("slot_sum")
    )


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return each tree's size and root split."""
    train_df, _ = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    forest = export_forest(RandomForest(CENSUS_ROLES).fit(train_df))
    return describe_trees(forest.to_table(spark))


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest, returning class probabilities summed over the trees and normalised."""
    train_df, test_df = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    forest = export_forest(RandomForest(CENSUS_ROLES).fit(train_df))
    scored_df = evaluation.normalize_scores(
        forest.transform(repartition_if_needed(test_df))
    )
    vote_cols = [
        (len(forest.trees) - F.col("votes")).alias("votes_0"),
        F.col("votes").alias("votes_1"),
    ]
    return scored_df.select(*RECORD_KEY, LABEL, *vote_cols, "p0", "p1", "prediction")


def boosting_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a booster on the training set and return each tree's size and root split."""
    train_df, _ = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    return describe_trees(BoostedTrees(CENSUS_ROLES).fit(train_df).to_table(spark))


def boosting_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the booster splits that send missing values (zeros) left and right, per continuous feature."""
    booster = BoostedTrees(CENSUS_ROLES).fit(load_labelled_records(spark, data_dir))
    return count_missing_directions(booster.to_table(spark))


def boosting_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a booster."""
    train_df, test_df = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    scored_df = (
        BoostedTrees(CENSUS_ROLES)
        .fit(train_df)
        .transform(repartition_if_needed(test_df))
    )
    return evaluation.normalize_scores(scored_df).select(
        *RECORD_KEY, LABEL, "margin", "p0", "p1", "prediction"
    )


def class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities for each logged score, or nulls if the logged value is missing or invalid."""
    return load_score_log(spark, data_dir).select("score_id", "p0", "p1")


def bind_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score log in the schema the metrics expect."""
    return load_score_log(spark, data_dir).select(
        "score_id", *MODEL_KEY, LABEL, "prediction", "p0"
    )


def filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged scores that are false positives or false negatives."""
    misclassified_df = evaluation.filter_by_outcome(
        load_score_log(spark, data_dir), "fp", "fn"
    )
    return misclassified_df.select("score_id", *MODEL_KEY, "outcome")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model."""
    return _select_report_columns(spark, data_dir, "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return _select_report_columns(spark, data_dir, *CONFUSION_CELLS)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of always predicting the majority class on each model's rows."""
    return _select_report_columns(spark, data_dir, "majority_baseline")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss of each model."""
    return _select_report_columns(spark, data_dir, "log_loss")


def matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Matthews correlation coefficient (MCC) of each model."""
    return _select_report_columns(spark, data_dir, "mcc")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")


def _select_report_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return evaluation.report(load_score_log(spark, data_dir), MODEL_KEY).select(
        *MODEL_KEY, *columns
    )
