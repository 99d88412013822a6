"""End-to-end pipelines that train and compare a random forest and boosted trees, starting from raw rows."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.functions.values import column
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.forest import RandomForest
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.operators.cleaning import clean
from tabgrove.operators.encoding import (
    FEATURES_COL,
    FeatureEncoder,
    FeatureEncoding,
    select_model_input,
    vector_width,
)
from tabgrove.operators.evaluation import evaluate_models, with_probabilities
from tabgrove.operators.splitting import split
from tabgrove.plans.inputs import BOOSTER, FOREST, RECORD_KEY, load_labelled_records
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import (
    materialize_summary,
    run_in_parallel,
    scratch_tables,
    repartition_if_needed,
    union_all,
    new_work_dir,
)
from tabgrove.sources.csv import (
    get_common_header,
    get_line_key_columns,
    parse_lines,
    read_lines,
    with_inferred_types,
)
from tabgrove.sources.tables import table_path
from tabgrove.sources.versions import write_snapshot

PREVIEW_ROWS = 5


def census_income_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census CSV lines, train both models on 70% of them and evaluate on the rest."""
    return compare_on_csv(
        spark, table_path(data_dir, "census_lines"), header=CSV_HEADER
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on held-out records, with the encoding fitted on the training set only."""
    return compare_on_table(
        load_labelled_records(spark, data_dir), CENSUS_ROLES, RECORD_KEY
    )


def train_on_feature_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the records as labels and feature vectors, then train and score both models from that table only."""
    records_df = load_labelled_records(spark, data_dir)
    encoded_df = (
        FeatureEncoder(CENSUS_ROLES)
        .fit(records_df)
        .transform(repartition_if_needed(records_df))
    )
    examples_df = select_model_input(encoded_df, RECORD_KEY).withColumnRenamed(
        LABEL, CENSUS_ROLES.target
    )
    features_df = write_snapshot(
        examples_df, folder or new_work_dir(spark, "feature-table")
    )
    return score_feature_table(features_df, RECORD_KEY, label_col=CENSUS_ROLES.target)


def score_feature_table(
    features_df: DataFrame,
    key: Sequence[str],
    label_col: str = LABEL,
    features_col: str = FEATURES_COL,
    forest: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train both models on 70% of a table of labels and dense or sparse vectors, and score the rest.

    Each output row has its `key` columns, label, vector `width` and `side` (train or test). `forest_p1` and
    `boosting_p1` are the probabilities of class 1 for test rows, and null for training rows.
    """
    train_df, test_df = split(features_df, key)
    column_params = {"label_col": label_col, "features_col": features_col}
    estimators = {
        "forest_p1": RandomForest(None, forest, **column_params),
        "boosting_p1": BoostedTrees(None, boosting, **column_params),
    }
    models = run_in_parallel(
        features_df.sparkSession,
        lambda estimator: estimator.fit(train_df),
        estimators.values(),
    )
    # Nest the key and label in a struct so that model output columns cannot overwrite them.
    width = vector_width(column(features_col)).alias("width")
    row_struct = F.struct(*map(column, key), column(label_col), width).alias("_row")
    scored_df = repartition_if_needed(test_df).select(row_struct, column(features_col))
    for output_col, model in zip(estimators, models):
        existing_cols = [column(name) for name in scored_df.columns]
        scored_df = with_probabilities(model.transform(scored_df)).select(
            *existing_cols, F.col("p1").alias(output_col)
        )
    unscored_df = train_df.select(row_struct).select(
        "_row.*", F.lit("train").alias("side")
    )
    scored_df = scored_df.select("_row.*", F.lit("test").alias("side"), *estimators)
    return scored_df.unionByName(unscored_df, allowMissingColumns=True)


def compare_on_csv(
    spark: SparkSession,
    location: str,
    roles: ColumnRoles = CENSUS_ROLES,
    header: Sequence[str] | None = None,
    forest: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train both models on the CSV files or line archive at `location`, and return one report row per model.

    Also prints the reports and summaries of the input and the training table. Column names come from
    the files' header unless `header` is given. The encoding is fitted on all lines, so it sees the
    features of the test rows but not their labels.
    """
    lines_df = read_lines(spark, location)
    key, header = get_line_key_columns(lines_df), header or get_common_header(lines_df)
    roles.check_against(header)
    string_cols = [
        name
        for name in header
        if roles.new_name(name) in (*roles.categorical, roles.target)
    ]
    with scratch_tables(spark, "csv-comparison") as materialize:
        parsed_df = materialize(
            parse_lines(lines_df, header).select(*key, *map(column, header))
        )
        raw_df = with_inferred_types(parsed_df, header, keep_text=string_cols)
        labelled_df = materialize(clean(raw_df, roles, key))
        input_rows = labelled_df.count()
        _print_table_summary(f"Input: {input_rows:,} rows", raw_df.drop(*key))
        encoding = FeatureEncoder(roles).fit(labelled_df)
        _print_table_summary(
            f"Training table: {encoding.width} slots",
            select_model_input(encoding.transform(labelled_df)),
        )
        reports_df = compare_on_table(
            labelled_df, roles, key, forest, boosting, encoding
        )
    reports_df = reports_df.select(
        "model",
        F.lit(input_rows).cast("bigint").alias("input_rows"),
        F.lit(encoding.width).alias("width"),
        *reports_df.columns[1:],
    )
    reports_df.show(truncate=False, vertical=True)
    return reports_df


def compare_on_table(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    key: Sequence[str],
    forest: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
    encoding: FeatureEncoding | None = None,
) -> DataFrame:
    """Train and evaluate both models on the same 70/30 train/test split of a cleaned table."""
    spark = labelled_df.sparkSession
    train_df, test_df = split(labelled_df, key)
    encoding = encoding or FeatureEncoder(roles).fit(train_df)
    estimators: dict[str, Estimator] = {
        FOREST: RandomForest(roles, forest, encoding),
        BOOSTER: BoostedTrees(roles, boosting, encoding),
    }
    test_df = repartition_if_needed(test_df)

    def train_and_evaluate(name: str) -> DataFrame:
        return materialize_summary(
            evaluate_models({name: estimators[name].fit(train_df)}, test_df)
        )

    return union_all(run_in_parallel(spark, train_and_evaluate, estimators))


def _print_table_summary(title: str, df: DataFrame) -> None:
    print(title)
    df.printSchema()
    df.show(PREVIEW_ROWS)
