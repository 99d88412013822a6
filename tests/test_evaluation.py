import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabgrove.functions import metrics
from tabgrove.operators import thresholds
from tabgrove.operators.bootstrap import compute_confidence_intervals
from tabgrove.operators.evaluation import normalize_scores, compare_losses, report
from tabgrove.operators.thresholds import Scenario
from tabgrove.plans import evaluation
from tabgrove.plans.inputs import load_score_log
from tabgrove.runtime import create_local_df
from tabgrove.sources.quarantine import ValidatedScoreLog
from tabgrove.sources.tables import read_table
from tests.sql import assert_matches_sql

LABELS = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
P1 = [0.875, 0.75, 0.625, 0.25, 0.75, 0.625, 0.5, 0.25, 0.125, 0.125]


@pytest.fixture(scope="module")
def classified(spark):
    """Ten rows of classifier output with custom column names."""
    rows = [
        (float(y), float(p > 0.5), Vectors.dense(1 - p, p)) for y, p in zip(LABELS, P1)
    ]
    return spark.createDataFrame(rows, ["income", "guess", "chances"])


@pytest.fixture(scope="module")
def scores(classified):
    return normalize_scores(
        classified, label="income", prediction="guess", probability="chances"
    )


def test_report_matches_known_values(scores):
    assert tuple(report(scores).first()) == pytest.approx(
        (10, 3, 2, 1, 4, 0.7, 0.6, 0.589253, 0.408248), abs=1e-6
    )
    assert compare_losses(scores).first().flipped_log_loss == pytest.approx(
        1.173026, abs=1e-6
    )


def test_metrics_match_spark_ml(classified, scores):
    multiclass = MulticlassClassificationEvaluator(
        labelCol="income", predictionCol="guess", probabilityCol="chances"
    )
    actual = report(scores).first()
    assert actual.accuracy == pytest.approx(
        multiclass.setMetricName("accuracy").evaluate(classified)
    )
    assert actual.log_loss == pytest.approx(
        multiclass.setMetricName("logLoss").evaluate(classified)
    )
    binary = BinaryClassificationEvaluator(
        labelCol="income", rawPredictionCol="chances"
    )
    assert thresholds.area_under_roc(scores).first().auc == pytest.approx(
        binary.evaluate(classified)
    )


def test_score_equal_to_threshold_is_not_selected(scores):
    scenarios = [
        Scenario(1, 5, 2, 0.375),
        Scenario(2, 5, 2, 0.5),
        Scenario(3, 0.5, 0.25, 0.5),
    ]
    gains = {
        row.scenario_id: row.gain
        for row in thresholds.compute_gain_by_scenario(scores, scenarios).collect()
    }
    assert gains == {1: 8, 2: 11, 3: 1.0}


def test_max_gain_thresholds_handle_arbitrary_gains_and_costs(scores):
    scenarios = [
        Scenario(1, 5, 2, 0),
        Scenario(2, 1, 9, 0),
        Scenario(3, -1, -1, 0),
        Scenario(4, 0, 0, 0),
    ]
    best = {
        row.scenario_id: row[1:]
        for row in thresholds.find_max_gain_thresholds(scores, scenarios).collect()
    }
    assert best == {
        1: (0.875, 4, 4, 12),
        2: (0.25, 1, 0, 1),
        3: (1.01, 4, 6, 2),
        4: (0.125, 0, 0, 0),
    }
    assert thresholds.find_max_gain_thresholds(scores, []).isEmpty()
    assert thresholds.find_max_gain_thresholds(scores.limit(0), scenarios).isEmpty()


def test_undefined_metrics_are_null(scores):
    assert tuple(report(scores.limit(0)).first()) == (
        0,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert report(scores.withColumn("prediction", F.lit(1.0))).first().mcc is None


def test_zero_probabilities_are_clipped_in_log_loss_and_skipped_in_flipped_loss(spark):
    rows = [(1, 1.0, [0.0, 1.0]), (1, 0.0, [1.0, 0.0]), (1, 1.0, [0.25, 0.75])]
    log_df = spark.createDataFrame(
        rows, "label int, prediction double, probability array<double>"
    )
    assert tuple(compare_losses(normalize_scores(log_df)).first()) == pytest.approx(
        (3, 11.608819, 0, 1, 1.386294), abs=1e-6
    )


def test_mcc_does_not_overflow_on_large_counts(spark):
    counts_df = create_local_df(
        spark,
        [(4 * 10**11, 10**11, 10**11, 4 * 10**11)],
        "tp long, fp long, fn long, tn long",
    )
    assert counts_df.select(metrics.mcc()).first().mcc == pytest.approx(0.6)


def test_report_uses_single_scan_with_column_pruning(spark, small_dir, capsys):
    evaluation.classification_report(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and "Python" not in plan
    assert (
        "struct<model_name:string,label:int,prediction:double,probability:array<double>>"
        in plan
    )


def test_confident_errors_applies_partial_limit_before_shuffle(
    spark, small_dir, capsys
):
    evaluation.confident_errors(spark, small_dir).explain()
    assert "row_number(), 100, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("job", [evaluation.custom_gain, evaluation.gain_curve])
def test_scenario_gains_use_single_scan_without_join(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1 and "Join" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_percentiles_are_observed_scores_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = (
        load_score_log(spark, data_dir)
        .where("label IN (0, 1) AND p0 IS NOT NULL")
        .select("model_name", "label", "p0")
    )
    groups = {
        key: group.p0.to_numpy()
        for key, group in log_df.toPandas().groupby(["model_name", "label"])
    }
    result = evaluation.score_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups) * len(evaluation.PERCENTS)
    for row in result:
        values = groups[row.model_name, row.label]
        quantile = row.pct / 100
        assert row.n == len(values) and row.p0 in values
        assert (values < row.p0).sum() <= (quantile + 0.001) * row.n + 1
        assert (values <= row.p0).sum() >= (quantile - 0.001) * row.n - 1


def bootstrap_confidence_intervals(label, prediction, p0, n_resamples=4000):
    """Return the 2.5th and 97.5th percentiles of each metric by resampling rows with replacement."""
    loss = -np.log(np.maximum(np.where(label == 0, p0, 1 - p0), 1e-15))
    indices = np.random.default_rng(5).integers(
        len(label), size=(n_resamples, len(label))
    )
    confusion_masks = [
        (label == y) & (prediction == y_pred)
        for y, y_pred in [(1, 1), (0, 1), (1, 0), (0, 0)]
    ]
    tp, fp, fn, tn = (
        mask[indices].sum(axis=1, dtype=float) for mask in confusion_masks
    )
    mcc = (tp * tn - fp * fn) / np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    samples = {
        "accuracy": (tp + tn) / len(label),
        "mcc": mcc,
        "log_loss": loss[indices].mean(1),
    }
    return {
        metric: np.percentile(values, [2.5, 97.5]) for metric, values in samples.items()
    }


@pytest.mark.parametrize("sure_misses", [0, 2])
def test_confidence_intervals_match_row_level_bootstrap(spark, sure_misses):
    rng = np.random.default_rng(1)
    p0 = rng.beta(0.3, 0.2, 1500)
    label = (rng.random(1500) > p0).astype(int)
    p0[:sure_misses], label[:sure_misses] = 1.0, 1
    prediction = (p0 < 0.5) * 1.0
    rows = [
        ("m", int(y), float(y_pred), [float(p)])
        for y, y_pred, p in zip(label, prediction, p0)
    ]
    log_df = normalize_scores(
        create_local_df(
            spark,
            rows,
            "model string, label int, prediction double, probability array<double>",
        )
    )
    expected = bootstrap_confidence_intervals(label, prediction, p0)
    point_estimates = report(log_df).first()
    intervals = sorted(compute_confidence_intervals(log_df, ["model"]).collect())
    assert [row.metric for row in intervals] == sorted(expected)
    for row, repartitioned_row in zip(
        intervals,
        sorted(
            compute_confidence_intervals(log_df.repartition(3), ["model"]).collect()
        ),
    ):
        low, high = expected[row.metric]
        assert (row.n, row.estimate) == pytest.approx(
            (1500, point_estimates[row.metric])
        )
        assert (row.low, row.high) == pytest.approx((low, high), abs=(high - low) / 10)
        assert (row.low, row.high) == pytest.approx(
            (repartitioned_row.low, repartitioned_row.high)
        )


def test_undefined_metric_has_null_confidence_interval(spark, awkward_dir):
    rows = evaluation.report_confidence_intervals(spark, awkward_dir).collect()
    intervals = {(row.model_name, row.metric): row for row in rows}
    assert tuple(intervals["one class", "mcc"])[2:] == (1, None, None, None)
    assert tuple(intervals["one class", "accuracy"])[2:] == (1, 1, 1, 1)
    assert ("useless", "accuracy") not in intervals


def test_validation_writes_each_score_once_with_rejection_reasons(
    spark, awkward_dir, tmp_path
):
    validated_log = ValidatedScoreLog(spark, str(tmp_path))
    log_df = read_table(spark, awkward_dir, "score_log")
    validated_log.check(log_df)
    valid_df = validated_log.sound()
    rejected_df = validated_log.quarantine()
    assert valid_df.columns == log_df.columns and rejected_df.columns == [
        *log_df.columns,
        "reason",
    ]
    written_df = valid_df.select("score_id").union(rejected_df.select("score_id"))
    assert_matches_sql(
        written_df, awkward_dir, "SELECT DISTINCT score_id FROM score_log"
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "bad_label",
        "bad_probability",
        "bad_prediction",
    }
