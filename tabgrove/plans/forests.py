"""Jobs that train random forests on the labelled records and evaluate them on holdout data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions import metrics
from tabgrove.functions.values import nan_to_null
from tabgrove.models.forest import RandomForest, export_forest, feature_importance
from tabgrove.operators import thresholds
from tabgrove.operators.codebook import Codebook
from tabgrove.operators.encoding import FeatureEncoding, count_categories
from tabgrove.operators.evaluation import normalize_scores, report
from tabgrove.operators.splitting import fold_no, is_in_sample, is_train, split
from tabgrove.plans.inputs import RECORD_KEY, gain_scenarios, load_labelled_records
from tabgrove.roles import LABEL
from tabgrove.runtime import (
    materialize_summary,
    run_in_parallel,
    create_local_df,
    scratch_folder,
    repartition_if_needed,
    union_all,
    new_work_dir,
)
from tabgrove.sources.tables import read_table
from tabgrove.sources.versions import write_snapshot

FOLDS = 5
TRAIN_PERCENTS = (1, 10, 50, 100)

_HOLDOUT_SCHEMA = "n bigint, accuracy double, majority_baseline double, log_loss double"


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its train/test assignment, plus the forest's scores for test records."""
    train, test = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    scored = _score_records(_fit_forest(train), test).withColumn("side", F.lit("test"))
    unscored = train.select(*RECORD_KEY, LABEL, F.lit("train").alias("side"))
    return scored.select(*unscored.columns, "p0", "p1", "prediction").unionByName(
        unscored, allowMissingColumns=True
    )


def forest_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and report its test set metrics alongside the majority-class baseline."""
    train, test = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    return report(_score_records(_fit_forest(train), test))


def forest_model_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the forest on all records and write it as a node table."""
    forest = export_forest(_fit_forest(load_labelled_records(spark, data_dir)))
    nodes = forest.to_table(spark).drop("missing_left")
    return write_snapshot(
        nodes.coalesce(1), folder or new_work_dir(spark, "forest-nodes")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their share of the forest's impurity reduction."""
    return feature_importance(
        spark, _fit_forest(load_labelled_records(spark, data_dir))
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one evaluation report per fold, fitting the forest and its encoding on the other four folds."""
    records = load_labelled_records(spark, data_dir)
    fold = fold_no(RECORD_KEY, FOLDS)

    def evaluate_fold(fold_id: int) -> DataFrame:
        scores = _score_records(
            _fit_forest(records.where(fold != fold_id)), records.where(fold == fold_id)
        )
        return materialize_summary(
            report(scores).select(F.lit(fold_id).alias("fold_no"), "*")
        )

    return union_all(
        run_in_parallel(spark, evaluate_fold, range(1, FOLDS + 1), at_once=FOLDS)
    )


def forest_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for forests trained on increasing fractions of the training set."""
    train, test = split(load_labelled_records(spark, data_dir), RECORD_KEY)

    def evaluate_sample(percent: int) -> tuple:
        sample = train.where(is_in_sample(RECORD_KEY, percent / 100))
        train_rows = sample.count()
        return percent, train_rows, *_compute_holdout_metrics(sample, train_rows, test)

    rows = run_in_parallel(spark, evaluate_sample, TRAIN_PERCENTS)
    return create_local_df(
        spark, rows, f"train_pct int, train_rows bigint, {_HOLDOUT_SCHEMA}"
    )


def gain_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each scenario's threshold for maximum gain on the training set and report its test set gain.

    Thresholds are tuned on out-of-bag scores, so every training row is used for both fitting and tuning.
    """
    scenarios = gain_scenarios(spark, data_dir)
    train, test = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    forest, oob_scores = RandomForest(CENSUS_ROLES).fit_with_out_of_bag(train)
    best_thresholds = thresholds.find_max_gain_thresholds(
        oob_scores, scenarios, copies="copies"
    )
    # With no rows to tune on, fall back to a threshold that selects no records.
    threshold_by_id = {
        row.scenario_id: row.best_threshold for row in best_thresholds.collect()
    }
    tuned_scenarios = [
        s._replace(threshold=threshold_by_id.get(s.scenario_id, 0.0)) for s in scenarios
    ]

    n, positives = test.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
    gains = thresholds.compute_gain_by_scenario(
        _score_records(forest, test), tuned_scenarios
    ).collect()
    metrics_by_id = {row.scenario_id: (row.tp, row.fp, row.gain) for row in gains}
    return create_local_df(
        spark,
        [
            (
                s.scenario_id,
                s.threshold,
                n,
                positives,
                *metrics_by_id.get(s.scenario_id, (0, 0, 0)),
            )
            for s in tuned_scenarios
        ],
        "scenario_id bigint, tuned_threshold double, n bigint, positives bigint, tp bigint, "
        "fp bigint, gain bigint",
    )


def regional_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a forest for each region.

    Each forest is trained as a separate distributed job, so a region can be of any size. A single
    scan writes the records to a table partitioned by region, and each job reads only its own
    partition. The category counts and means for the encodings come from grouped aggregations over
    all regions. The largest regions are submitted first. A small region needs two cores, so
    concurrency is limited to half the core count.
    """
    districts = read_table(spark, data_dir, "districts").where(
        F.col("region_name").isNotNull()
    )
    records = load_labelled_records(spark, data_dir, keep=["district_id"]).join(
        districts.select(
            "district_id",
            "region_name",
            F.concat(F.lit("r"), F.md5("region_name")).alias("region_key"),
        ),
        "district_id",
    )
    with scratch_folder(spark, "records-by-region") as path:
        records, in_train = _write_partitioned_by_region(
            records, f"{path}/records"
        ), is_train(RECORD_KEY)
        counts = count_categories(
            records.where(in_train), CENSUS_ROLES.categorical, by=["region_key"]
        )
        counts = _write_partitioned_by_region(counts, f"{path}/counts")
        region_stats = records.groupBy("region_key", "region_name").agg(
            F.count("*").alias("records"),
            F.count_if(in_train).alias("train_rows"),
            *metrics.class_count_aggregates(F.col(LABEL)),
            *(
                F.avg(F.when(in_train, nan_to_null(F.col(name)))).alias(name)
                for name in CENSUS_ROLES.continuous
            ),
        )

        def evaluate_region(region: Row) -> tuple:
            in_region = F.col("region_key") == region.region_key
            means = {name: region[name] or 0.0 for name in CENSUS_ROLES.continuous}
            encoding = FeatureEncoding(
                CENSUS_ROLES.categorical,
                means,
                Codebook.learn(counts.where(in_region), True),
            )
            train, test = split(records.where(in_region), RECORD_KEY)
            holdout_metrics = _compute_holdout_metrics(
                train, region.train_rows, test, encoding
            )
            return (
                region.region_name,
                region.records,
                region.positives,
                *holdout_metrics,
            )

        largest_first = sorted(
            region_stats.collect(), key=lambda region: -region.records
        )
        rows = run_in_parallel(
            spark,
            evaluate_region,
            largest_first,
            max(spark.sparkContext.defaultParallelism // 2, 1),
        )
    return create_local_df(
        spark,
        rows,
        f"region_name string, records bigint, positives bigint, {_HOLDOUT_SCHEMA}",
    )


def _write_partitioned_by_region(rows: DataFrame, path: str) -> DataFrame:
    rows.write.partitionBy("region_key").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fit_forest(
    train: DataFrame, encoding: FeatureEncoding | None = None
) -> PipelineModel:
    return RandomForest(CENSUS_ROLES, encoding=encoding).fit(train)


def _score_records(forest: PipelineModel, records: DataFrame) -> DataFrame:
    return normalize_scores(forest.transform(repartition_if_needed(records)))


def _compute_holdout_metrics(
    train: DataFrame,
    train_rows: int,
    test: DataFrame,
    encoding: FeatureEncoding | None = None,
) -> tuple:
    """Fit and evaluate a forest, returning a `_HOLDOUT_SCHEMA` row. Metrics are null if either split is empty."""
    if train_rows == 0:
        return test.count(), None, None, None
    report_row = report(_score_records(_fit_forest(train, encoding), test)).first()
    return (
        report_row.n,
        report_row.accuracy,
        report_row.majority_baseline,
        report_row.log_loss,
    )
