"""DuckDB reference queries for the jobs in `evaluation`."""

from tabgrove.plans.shared_sql import (
    DISTINCT_SCORES,
    LABEL,
    LATEST_ARRIVALS,
    MCC,
    SCORES,
    cells,
    render_for_each,
    unpivot_categorical_sql,
    loss,
    outcome,
    report,
    verdict_counts_sql,
)

_USABLE = "usable AS (SELECT * FROM scores WHERE label IN (0, 1) AND p0 IS NOT NULL)"
_GAIN = "tp * gain_true_positive - fp * cost_false_positive"

CLASSIFICATION_REPORT = f"WITH {SCORES} {report('scores', 'model_name')}"

SCORE_OUTCOMES = f"""
WITH {DISTINCT_SCORES}
SELECT score_id, model_name, p0, {outcome()} AS outcome, coalesce(label = prediction, false) AS is_correct
FROM scores"""

CONFIDENT_ERRORS = f"""
WITH {DISTINCT_SCORES}, errors AS (SELECT *, {outcome()} AS outcome FROM scores WHERE p0 IS NOT NULL)
SELECT model_name, outcome,
    row_number() OVER (PARTITION BY model_name, outcome ORDER BY if(outcome = 'fp', p0, -p0), score_id)::INT AS rank_no,
    score_id, record_id, p0
FROM errors WHERE outcome IN ('fp', 'fn') QUALIFY rank_no <= 100"""

LOG_LOSS_BOTH_WAYS = f"""
WITH {SCORES}, {_USABLE},
losses AS (
    SELECT model_name, count(*) AS n, avg({loss()}) AS log_loss, avg(label) AS r,
        count(*) FILTER (p0 > 0 AND p0 < 1) AS flipped_n,
        avg(CASE WHEN p0 > 0 AND p0 < 1 THEN -(label * ln(p0) + (1 - label) * ln(1 - p0)) END) AS flipped_log_loss
    FROM usable GROUP BY model_name)
SELECT model_name, coalesce(n, 0) AS n, log_loss,
    CASE WHEN r IN (0, 1) THEN 0 ELSE -(r * ln(r) + (1 - r) * ln(1 - r)) END AS prior_log_loss,
    coalesce(flipped_n, 0) AS flipped_n, flipped_log_loss
FROM (SELECT DISTINCT model_name FROM scores) LEFT JOIN losses USING (model_name)"""

CALIBRATION_TABLE = f"""
WITH {SCORES}, {_USABLE}
SELECT model_name, {render_for_each("(p0 >= {name} / 10)::INT", range(1, 10), " + ")} AS band, count(*) AS n,
    avg(p0) AS mean_p0, avg(1 - label) AS share_label_0, avg({loss()}) AS log_loss
FROM usable GROUP BY model_name, band"""

SCORE_LOG_VALIDATION = f"""
WITH {DISTINCT_SCORES},
verdicts AS (
    SELECT model_name,
        CASE WHEN (label IN (0, 1)) IS NOT TRUE THEN 'bad_label'
             WHEN (len(probability) = 2 AND p0 IS NOT NULL AND probability[2] BETWEEN 0 AND 1
                   AND abs(p0 + probability[2] - 1) <= 1e-6) IS NOT TRUE THEN 'bad_probability'
             WHEN (prediction IN (0, 1)) IS NOT TRUE OR (prediction = 0 AND p0 < 0.5)
                  OR (prediction = 1 AND p0 > 0.5) THEN 'bad_prediction'
             ELSE 'sound' END AS verdict
    FROM scores)
SELECT model_name, n, n - count(*) AS repeats,
    {verdict_counts_sql("bad_label", "bad_probability", "bad_prediction", "sound")}
FROM verdicts JOIN (SELECT model_name, count(*) AS n FROM score_log GROUP BY model_name) USING (model_name)
GROUP BY model_name, n"""

CUSTOM_GAIN = f"""
WITH {SCORES}
SELECT model_name, scenario_id, count(*) FILTER (p0 < threshold AND label = 1) AS tp,
    count(*) FILTER (p0 < threshold AND label = 0) AS fp, {_GAIN} AS gain
FROM scores, gain_scenarios GROUP BY model_name, scenario_id, gain_true_positive, cost_false_positive"""

GAIN_CURVE = f"""
WITH {SCORES},
curve AS (
    SELECT model_name, pct::INT AS threshold_pct, count(*) FILTER (p0 < pct / 100 AND label = 1) AS tp,
        count(*) FILTER (p0 < pct / 100 AND label = 0) AS fp
    FROM scores, range(101) steps(pct) GROUP BY model_name, pct)
SELECT model_name, scenario_id, threshold_pct, tp, fp, {_GAIN} AS gain FROM curve, gain_scenarios"""

_CUTS = """cuts AS (
    SELECT model_name, p0 AS best_threshold,
        coalesce(sum(sum(label)) OVER below, 0)::BIGINT AS tp,
        coalesce(sum(sum(1 - label)) OVER below, 0)::BIGINT AS fp,
        sum(sum(label)) OVER whole::BIGINT - tp AS fn, sum(sum(1 - label)) OVER whole::BIGINT - fp AS tn
    FROM usable GROUP BY model_name, p0
    WINDOW whole AS (PARTITION BY model_name),
        below AS (PARTITION BY model_name ORDER BY p0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

BEST_GAIN_THRESHOLD = f"""
WITH {SCORES}, {_USABLE}, {_CUTS},
candidates AS (
    SELECT model_name, best_threshold, tp, fp FROM cuts
    UNION ALL SELECT model_name, 1.01, sum(label)::BIGINT, sum(1 - label)::BIGINT FROM usable GROUP BY model_name)
SELECT model_name, scenario_id, best_threshold, tp, fp, {_GAIN} AS gain FROM candidates, gain_scenarios
QUALIFY row_number() OVER (PARTITION BY model_name, scenario_id ORDER BY gain DESC, best_threshold) = 1"""

BEST_MCC_THRESHOLD = f"""
WITH {SCORES}, {_USABLE}, {_CUTS},
tied AS (SELECT *, {MCC} AS mcc FROM cuts QUALIFY mcc >= max(mcc) OVER (PARTITION BY model_name) - 1e-12)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY best_threshold) = 1"""

ROC_AREA = f"""
WITH {SCORES}, {_USABLE},
ranked AS (
    SELECT model_name, label, p0, rank() OVER (PARTITION BY model_name ORDER BY p0)
        + (count(*) OVER (PARTITION BY model_name, p0) - 1) / 2 AS mean_rank
    FROM usable)
SELECT model_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    count(DISTINCT p0) AS distinct_scores,
    (sum(mean_rank) FILTER (label = 0) - negatives * (negatives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT DISTINCT model_name FROM scores) LEFT JOIN ranked USING (model_name) GROUP BY model_name"""

TOP_TENTH_BY_DISTRICT = f"""
WITH {DISTINCT_SCORES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, district_id ORDER BY p0, score_id)
        <= ceil(count(*) OVER (PARTITION BY model_name, district_id) / 10) AS chosen
    FROM scores WHERE p0 IS NOT NULL)
SELECT model_name, district_id, count(*) AS n, count(*) FILTER (chosen) AS selected,
    count(*) FILTER (chosen AND label = 1) AS tp, count(*) FILTER (chosen AND label = 0) AS fp,
    max(p0) FILTER (chosen) AS last_p0, tp / nullif(count(*) FILTER (label = 1), 0) AS caught
FROM marked GROUP BY model_name, district_id"""

REPORT_BY_GEOGRAPHY = f"""
WITH {SCORES}, placed AS (SELECT * FROM scores LEFT JOIN districts USING (district_id)),
levels AS (
    SELECT *, 'district' AS area_level FROM placed
    UNION ALL SELECT * REPLACE (NULL AS district_id), 'region' FROM placed
    UNION ALL SELECT * REPLACE (NULL AS district_id, NULL AS region_name), 'all' FROM placed)
SELECT * EXCLUDE (log_loss) FROM ({report("levels", "model_name, area_level, region_name, district_id")})"""

REPORT_BY_CATEGORY = f"""
WITH {LATEST_ARRIVALS},
matched AS (SELECT * FROM score_log JOIN latest USING (record_id) WHERE withdrawn IS NOT TRUE)
SELECT model_name, feature, category, count(*) AS n, {cells()},
    count(*) FILTER (label = prediction) / n AS accuracy,
    tp / nullif(tp + fn, 0) AS true_positive_rate, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM ({unpivot_categorical_sql("matched", "model_name, label, prediction")}) GROUP BY model_name, feature, category"""

REPORT_ROLLING_WEEK = f"""
WITH {SCORES}, days AS (SELECT DISTINCT model_name, scored_at::DATE AS scored_day FROM scores),
weeks AS (
    SELECT model_name, scored_day, label, prediction, p0, scored_at::DATE = scored_day AS is_last_day
    FROM days JOIN scores USING (model_name) WHERE scored_at::DATE BETWEEN scored_day - 6 AND scored_day),
daily AS (
    SELECT model_name, scored_day, count(*) AS day_n, count(*) FILTER (label = prediction) / count(*) AS day_accuracy
    FROM weeks WHERE is_last_day GROUP BY model_name, scored_day)
SELECT daily.*, n AS week_n, accuracy AS week_accuracy, mcc AS week_mcc, log_loss AS week_log_loss
FROM daily JOIN ({report("weeks", "model_name, scored_day")}) USING (model_name, scored_day)"""

REPORT_ON_VERIFIED_INCOME = f"""
WITH {DISTINCT_SCORES},
verified AS (
    SELECT record_id, {LABEL} AS truth FROM income_checks WHERE record_id IS NOT NULL AND income IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY checked_at DESC, check_id DESC) = 1)
SELECT *, (tp + tn) / nullif(n, 0) AS accuracy, {MCC} AS mcc
FROM (SELECT model_name, count(*) AS scores, count(truth) AS n,
        count(truth) FILTER (label IS DISTINCT FROM truth) AS relabelled, {cells("truth")}
      FROM scores LEFT JOIN verified USING (record_id) GROUP BY model_name)"""

_LATEST_SCORE = """record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, record_id ORDER BY scored_at DESC, score_id DESC) = 1"""

PAIRED_MODEL_COMPARISON = f"""
WITH latest AS (
    SELECT model_name, record_id, label = prediction AS ok FROM score_log
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND {_LATEST_SCORE})
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
    count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
    count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
    (only_a_right - only_b_right) / n AS accuracy_gap,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM latest a JOIN latest b ON a.record_id = b.record_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

BLENDED_MODEL_REPORT = f"""
WITH {SCORES}, {_USABLE}, latest AS (SELECT * FROM usable WHERE {_LATEST_SCORE}),
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.label, a.p0 AS pa, b.p0 AS pb, (pa + pb) / 2 AS blend
    FROM latest a JOIN latest b ON a.record_id = b.record_id AND a.label = b.label AND a.model_name < b.model_name)
SELECT model_a, model_b, count(*) AS n, avg({loss(p0="pa")}) AS log_loss_a, avg({loss(p0="pb")}) AS log_loss_b,
    avg({loss(p0="blend")}) AS log_loss_blend, avg(((blend < 0.5)::INT = label)::INT) AS accuracy_blend
FROM shared GROUP BY model_a, model_b"""
