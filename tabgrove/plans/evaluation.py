"""Jobs that evaluate deployed models from their score log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions.values import timestamp_ntz_literal
from tabgrove.operators import (
    bootstrap,
    breakdowns,
    comparisons,
    evaluation,
    recalibration,
    revisions,
    thresholds,
)
from tabgrove.plans.inputs import MODEL_KEY, gain_scenarios, load_score_log
from tabgrove.runtime import new_work_dir
from tabgrove.sources.quarantine import ValidatedScoreLog
from tabgrove.sources.tables import read_table

ERRORS_TO_REVIEW = 100
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
RECALIBRATE_FROM = datetime(2024, 5, 1)

_RECENCY = ("scored_at", "score_id")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, majority baseline, log-loss and Matthews correlation."""
    return evaluation.report(load_score_log(spark, data_dir), MODEL_KEY)


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scores with their probability of class 0 and confusion matrix outcome."""
    scores_df = evaluation.with_outcomes(load_score_log(spark, data_dir))
    return scores_df.select(
        "score_id", "model_name", "p0", "outcome", "is_correct"
    ).distinct()


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 most confident false positives and 100 most confident false negatives."""
    return evaluation.get_most_confident_errors(
        load_score_log(spark, data_dir),
        MODEL_KEY,
        "score_id",
        ERRORS_TO_REVIEW,
        keep=["record_id"],
    )


def log_loss_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log-loss, the class-prior baseline loss, and the loss with the classes swapped."""
    return evaluation.compare_losses(load_score_log(spark, data_dir), MODEL_KEY)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates of class 0 in ten probability bins per model."""
    return evaluation.calibration(load_score_log(spark, data_dir), MODEL_KEY)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, start: datetime = RECALIBRATE_FROM
) -> DataFrame:
    """Recalibrate each model's scores from `start` onward with isotonic regression fitted on its earlier scores.

    Scores logged more than once are deduplicated. Labels from `start` onward are not used.
    """
    scores_df = load_score_log(spark, data_dir)
    is_from_start = F.col("scored_at") >= timestamp_ntz_literal(start)
    history_df = (
        scores_df.where(~is_from_start & evaluation.has_valid_loss())
        .select("score_id", *MODEL_KEY, "p0", "label")
        .distinct()
    )
    recent_df = (
        scores_df.where(is_from_start).select("score_id", *MODEL_KEY, "p0").distinct()
    )
    calibration_steps = recalibration.fit_isotonic_calibration(history_df, MODEL_KEY)
    calibrated_df = recalibration.apply_calibration(
        recent_df, calibration_steps, MODEL_KEY, ["score_id"]
    )
    return calibrated_df.select("score_id", *MODEL_KEY, "learned_from", "calibrated_p1")


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each model's p0 within each true class."""
    return evaluation.compute_score_percentiles(
        load_score_log(spark, data_dir), MODEL_KEY, PERCENTS
    )


def score_log_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write deduplicated valid scores, quarantine invalid ones, and return the counts of both per model."""
    validated_log = ValidatedScoreLog(
        spark, folder or new_work_dir(spark, "checked-scores")
    )
    validated_log.check(read_table(spark, data_dir, "score_log"))
    return validated_log.account(MODEL_KEY)


def custom_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's gain under each scenario, at the scenario's own threshold."""
    scenarios = gain_scenarios(spark, data_dir)
    return thresholds.compute_gain_by_scenario(
        load_score_log(spark, data_dir), scenarios, MODEL_KEY
    )


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's gain under each scenario, at thresholds in steps of 0.01."""
    scenarios = gain_scenarios(spark, data_dir)
    return thresholds.compute_gain_by_threshold(
        load_score_log(spark, data_dir), scenarios, MODEL_KEY
    )


def best_gain_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's gain under each scenario."""
    scenarios = gain_scenarios(spark, data_dir)
    return thresholds.find_max_gain_thresholds(
        load_score_log(spark, data_dir), scenarios, MODEL_KEY
    )


def best_mcc_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's Matthews correlation."""
    return thresholds.find_max_mcc_threshold(load_score_log(spark, data_dir), MODEL_KEY)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return thresholds.area_under_roc(load_score_log(spark, data_dir), MODEL_KEY)


def top_tenth_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true positives and recall when only the top decile of each district is selected."""
    group_cols = [*MODEL_KEY, "district_id"]
    return thresholds.evaluate_top_fraction(
        load_score_log(spark, data_dir), group_cols, "score_id", one_in=10
    )


def report_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by district, by region and overall."""
    districts_df = read_table(spark, data_dir, "districts")
    return breakdowns.by_geography(
        load_score_log(spark, data_dir), districts_df, MODEL_KEY
    )


def report_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rates per category, using the latest revision of each active form."""
    forms_df = revisions.get_active_forms(
        read_table(spark, data_dir, "census_arrivals"), CENSUS_ROLES.categorical
    )
    scores_df = load_score_log(spark, data_dir)
    return breakdowns.by_category(
        scores_df, forms_df, "record_id", CENSUS_ROLES.categorical, MODEL_KEY
    )


def report_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy and its metrics over a trailing seven-day window."""
    scores_df = load_score_log(spark, data_dir)
    return breakdowns.report_by_trailing_week(
        scores_df, "scored_at", "scored_day", MODEL_KEY
    )


def report_on_verified_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model against verified incomes instead of self-reported ones."""
    verified_labels_df = revisions.get_verified_labels(
        read_table(spark, data_dir, "income_checks"), CENSUS_ROLES
    )
    scores_df = load_score_log(spark, data_dir)
    return breakdowns.report_with_verified_labels(
        scores_df, verified_labels_df, "record_id", "score_id", MODEL_KEY
    )


def report_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy, log-loss and Matthews correlation."""
    return bootstrap.compute_confidence_intervals(
        load_score_log(spark, data_dir), MODEL_KEY
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each model pair with McNemar's test, on the records that both scored."""
    scores_df = load_score_log(spark, data_dir)
    return comparisons.compare_paired_accuracy(
        scores_df, "model_name", "record_id", _RECENCY
    )


def blended_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log-loss of each model pair's averaged probabilities with that of the individual models."""
    scores_df = load_score_log(spark, data_dir)
    return comparisons.compare_ensemble_losses(
        scores_df, "model_name", "record_id", _RECENCY
    )
