"""Jobs that load, profile, clean, encode and split the census data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES, CSV_HEADER, CSV_TYPES, HIGH_INCOME
from tabgrove.models.settings import BoostingSettings
from tabgrove.operators import drift, encoding, imputation, profiling, screening
from tabgrove.operators.cleaning import clean
from tabgrove.operators.encoding import FEATURES_COL, FeatureEncoder
from tabgrove.operators.splitting import with_train_test_split
from tabgrove.plans.inputs import RECORD_KEY, load_csv_fields, load_labelled_records
from tabgrove.roles import LABEL
from tabgrove.runtime import repartition_if_needed, new_work_dir, materialize_to_parquet
from tabgrove.sources import csv
from tabgrove.sources.quarantine import CsvLoader
from tabgrove.sources.tables import read_table

TREE_BINS = 32


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV field's type from all of its values, and report row and null counts."""
    return csv.infer_schema(load_csv_fields(spark, data_dir), CSV_HEADER)


def csv_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each CSV data line into a binary label, null-filled categories and numerics. No line is rejected."""
    return clean(load_csv_fields(spark, data_dir), CENSUS_ROLES, ["line_id"])


def csv_load_with_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load valid CSV lines into a typed table, quarantine invalid ones, and return per-file load counts."""
    folder = folder or new_work_dir(spark, "csv-loads")
    loader = CsvLoader(spark, folder, CSV_HEADER, CSV_TYPES, CENSUS_ROLES, HIGH_INCOME)
    loader.load(repartition_if_needed(read_table(spark, data_dir, "census_lines")))
    return loader.account()


def build_csv_training_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return a table with a label and feature vector per CSV data line, along with the vector size."""
    cleaned = materialize_to_parquet(csv_clean_records(spark, data_dir), "clean-lines")
    encoder_model = FeatureEncoder(CENSUS_ROLES).fit(cleaned)
    return (
        encoding.select_model_input(encoder_model.transform(cleaned), ["line_id"]),
        encoder_model.width,
    )


def census_csv_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the CSV lines, exploded to one row per non-zero vector slot."""
    table, width = build_csv_training_table(spark, data_dir)
    slots = encoding.explode_nonzero_slots(table)
    return slots.select(
        "line_id", "slot", "slot_value", LABEL, F.lit(width).alias("width")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, mode and range of each feature and the target."""
    records = read_table(spark, data_dir, "census_records")
    return profiling.profile_columns(
        records,
        [*CENSUS_ROLES.categorical, CENSUS_ROLES.target],
        CENSUS_ROLES.continuous,
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label assigned to each raw income value, to detect misspelt low incomes mapped to class 1."""
    return profiling.audit_target(
        read_table(spark, data_dir, "census_records"), CENSUS_ROLES, HIGH_INCOME
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the continuous features with the mean."""
    return _imputed(read_table(spark, data_dir, "census_records"), "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the continuous features with the median, which is robust to long tails."""
    return _imputed(read_table(spark, data_dir, "census_records"), "median")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category with its class counts, index and vector slot. A column's rarest category has no slot."""
    counts = profiling.value_counts(
        load_labelled_records(spark, data_dir), CENSUS_ROLES.categorical
    )
    return encoding.describe_vocabulary(counts, CENSUS_ROLES.categorical)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's categorical values as their frequency ranks."""
    records = read_table(spark, data_dir, "census_records")
    vocabulary = encoding.fit_vocabulary(records, CENSUS_ROLES.categorical)
    indexed = encoding.index_categories(records, vocabulary, CENSUS_ROLES.categorical)
    index_cols = [
        F.col(f"{name}_indexed").cast("double") for name in CENSUS_ROLES.categorical
    ]
    return indexed.select(*RECORD_KEY, *index_cols)


def build_arrival_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return one feature vector per arrival, along with the vector size.

    The encoder is fitted on the labelled records. `unseen` counts the arrival's out-of-vocabulary categories.
    """
    encoder_model = FeatureEncoder(CENSUS_ROLES).fit(
        read_table(spark, data_dir, "census_records")
    )
    arrivals = read_table(spark, data_dir, "census_arrivals").select(
        "arrival_id", *CENSUS_ROLES.features
    )
    unseen_count = sum(
        F.col(f"{name}_indexed").isNull().cast("int")
        for name in CENSUS_ROLES.categorical
    )
    vectors = encoder_model.transform(arrivals.distinct()).select(
        "arrival_id", unseen_count.alias("unseen"), FEATURES_COL
    )
    return vectors, encoder_model.width


def encode_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the arrivals as feature vectors, exploded to one row per non-zero slot."""
    vectors, width = build_arrival_vectors(spark, data_dir)
    slots = encoding.explode_nonzero_slots(vectors)
    return slots.select(
        "arrival_id", "slot", "slot_value", "unseen", F.lit(width).alias("width")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a deterministic 70/30 train/test split based only on its ID."""
    return with_train_test_split(
        load_labelled_records(spark, data_dir), RECORD_KEY
    ).select(*RECORD_KEY, LABEL, "side")


def feature_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cut points of 32 equal-frequency bins per continuous feature, with cumulative counts."""
    counts = profiling.value_counts(
        load_labelled_records(spark, data_dir), continuous=CENSUS_ROLES.continuous
    )
    cuts = profiling.compute_quantile_cuts(
        profiling.compute_cumulative_counts(counts), TREE_BINS
    )
    return cuts.withColumn("cut_value", F.col("cut_value").cast("int"))


def gini_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split with the largest Gini impurity reduction for each feature."""
    records = _load_imputed_records(spark, data_dir)
    return screening.find_best_gini_splits(
        profiling.value_counts(
            records, CENSUS_ROLES.categorical, CENSUS_ROLES.continuous
        )
    )


def boosting_missing_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous feature's best first-round boosting split and default direction for missing (zero) values."""
    settings = BoostingSettings()
    return screening.find_best_first_round_splits(
        profiling.value_counts(
            _load_imputed_records(spark, data_dir), continuous=CENSUS_ROLES.continuous
        ),
        missing=settings.missing,
        rate=settings.rate,
        split_penalty=settings.split_penalty,
        leaf_penalty=settings.leaf_penalty,
        min_child_weight=settings.min_child_weight,
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each month's arrivals and the labelled records."""
    month = F.trunc(F.col("collected_at").cast("date"), "month").alias("month_start")
    arrivals = (
        read_table(spark, data_dir, "census_arrivals")
        .where(F.col("collected_at").isNotNull())
        .select("arrival_id", month, *CENSUS_ROLES.features)
        .distinct()
    )
    records = read_table(spark, data_dir, "census_records")
    return drift.compute_feature_drift(records, arrivals, CENSUS_ROLES, "month_start")


def _imputed(records: DataFrame, strategy: str) -> DataFrame:
    fill_values = imputation.compute_fill_values(
        records, CENSUS_ROLES.continuous, strategy
    )
    null_count = sum(
        F.col(name).isNull().cast("int") for name in CENSUS_ROLES.continuous
    )
    imputed_cols = [f"{name}_imputed" for name in CENSUS_ROLES.continuous]
    return imputation.impute(records, fill_values).select(
        *RECORD_KEY, *imputed_cols, null_count.alias("filled")
    )


def _load_imputed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_labelled_records(spark, data_dir)
    means = imputation.compute_fill_values(records, CENSUS_ROLES.continuous)
    return imputation.impute(records, means, suffix="")
