"""DuckDB reference queries that compute the final output of the `census` jobs over the full input."""

from tabgrove.plans.shared_sql import (
    CONTINUOUS,
    CSV_CLEANED,
    DISTINCT_ARRIVALS,
    DISTINCT_SCORES,
    FEATURES,
    LABEL,
    LATEST_ARRIVALS,
    render_for_each,
    unpivot_categorical_sql,
    outcome,
    report,
    vocabulary,
    tree_traversal_ctes,
)

STREAM_CSV_INGEST = f"""
WITH {CSV_CLEANED}
SELECT label, education, count(*) AS n, count(DISTINCT file_id) AS files,
    count(*) FILTER ({render_for_each("{name} IS NULL", CONTINUOUS, " OR ")}) AS incomplete, avg(hours_per_week) AS mean_hours
FROM cleaned GROUP BY label, education"""

STREAM_SCORE_ARRIVALS = f"""
WITH RECURSIVE {DISTINCT_ARRIVALS}, forms AS (SELECT * FROM arrivals WHERE withdrawn IS NOT TRUE),
{tree_traversal_ctes("forms", "arrival_id", "booster_nodes", zero_is_missing=True)}
SELECT arrival_id, record_id, revision, coalesce(sum(node_value), 0) AS margin, 1 / (1 + exp(-margin)) AS p1,
    (margin > 0)::DOUBLE AS prediction
FROM forms LEFT JOIN booster_nodes_ends USING (arrival_id) GROUP BY arrival_id, record_id, revision"""

STREAM_UNSEEN_CATEGORIES = f"""
WITH {DISTINCT_ARRIVALS}
SELECT feature, category, count(*) AS arrivals,
    first(arrival_id ORDER BY received_at, arrival_id) AS first_arrival_id,
    min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM ({unpivot_categorical_sql("arrivals", "arrival_id, received_at")})
ANTI JOIN ({unpivot_categorical_sql("census_records", "record_id")}) USING (feature, category)
GROUP BY feature, category"""

STREAM_ENCODING_REFRESH = f"""
WITH {LATEST_ARRIVALS},
remaining AS (
    SELECT 0 AS label, {FEATURES} FROM census_records ANTI JOIN latest USING (record_id)
    UNION ALL SELECT 0, {FEATURES} FROM latest WHERE withdrawn IS NOT TRUE)
SELECT feature, category, n, category_index, NULL::DOUBLE AS mean_value FROM ({vocabulary("remaining")})
{render_for_each("UNION ALL SELECT '{name}', NULL, count({name}), NULL, avg({name}) FROM remaining", CONTINUOUS, " ")}"""

STREAM_RUNNING_REPORT = f"WITH {DISTINCT_SCORES} {report('scores', 'model_name')}"

STREAM_DAILY_GAIN = f"""
WITH {DISTINCT_SCORES}, timed AS (SELECT *, logged_at > scored_at + INTERVAL 48 HOUR AS is_late FROM scores)
SELECT model_name, scored_at::DATE AS scored_day, scenario_id,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    count(*) FILTER (NOT is_late AND p0 < threshold AND label = 1) AS tp,
    count(*) FILTER (NOT is_late AND p0 < threshold AND label = 0) AS fp,
    tp * gain_true_positive - fp * cost_false_positive AS gain
FROM timed, gain_scenarios GROUP BY model_name, scored_day, scenario_id, gain_true_positive, cost_false_positive"""

STREAM_BASELINE_ALERTS = f"""
WITH {DISTINCT_SCORES},
bad_days AS (
    SELECT model_name, scored_at::DATE AS day, count(*) AS n, count(*) FILTER (label = prediction) AS correct,
        greatest(sum(label), sum(1 - label)) AS baseline_correct
    FROM scores WHERE label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY model_name, day HAVING correct < baseline_correct),
starts AS (
    SELECT *, lag(day) OVER (PARTITION BY model_name ORDER BY day) IS DISTINCT FROM day - 1 AS is_start FROM bad_days),
runs AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY model_name ORDER BY day) AS run FROM starts)
SELECT model_name, min(day) AS first_day, max(day) AS last_day, sum(n)::BIGINT AS n,
    sum(correct)::BIGINT AS correct, sum(baseline_correct)::BIGINT AS baseline_correct
FROM runs GROUP BY model_name, run HAVING count(*) >= 2"""

STREAM_MATCH_VERIFIED_INCOME = f"""
WITH {DISTINCT_SCORES},
checks AS (SELECT DISTINCT *, {LABEL} AS verified_label FROM income_checks WHERE income IS NOT NULL)
SELECT score_id, check_id, model_name, verified_label, {outcome("verified_label")} AS outcome
FROM scores JOIN checks USING (record_id) WHERE checked_at BETWEEN scored_at AND scored_at + INTERVAL 720 HOUR"""
