"""DuckDB SQL reference queries for the jobs in `preparation`."""

from tabgrove.census import CSV_HEADER
from tabgrove.plans.shared_sql import (
    CATEGORICAL,
    CONTINUOUS,
    CSV_CLEANED,
    CSV_FIELDS,
    DISTINCT_ARRIVALS,
    RECORDS,
    render_for_each,
    encoding_ctes,
    unpivot_categorical_sql,
    unpivot_continuous_sql,
    number,
    verdict_counts_sql,
    vocabulary,
)

_FIELD_VALUES = render_for_each(
    """SELECT {no} AS field_no, '{name}' AS column_name, "{name}" AS v FROM fields""",
    CSV_HEADER,
    " UNION ALL ",
)

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_FIELDS},
kinds AS (
    SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AS whole, v = 'NaN' OR {number("v")} IS NOT NULL AS numeric
    FROM ({_FIELD_VALUES}) WHERE v IS NOT NULL)
SELECT field_no, column_name,
    CASE WHEN bool_and(whole AND TRY_CAST(v AS INT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'int'
         WHEN bool_and(whole AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
         WHEN bool_and(numeric) THEN 'double' ELSE 'string' END AS inferred_type,
    (SELECT count(*) FROM fields) AS n, (SELECT count(*) FROM fields) - count(v) AS null_count,
    count(*) FILTER (NOT numeric) AS text_count
FROM (VALUES {render_for_each("({no}, '{name}')", CSV_HEADER)}) header(field_no, column_name)
LEFT JOIN kinds USING (field_no, column_name) GROUP BY field_no, column_name"""

CSV_CLEAN_RECORDS = f"WITH {CSV_CLEANED} SELECT * EXCLUDE (file_id) FROM cleaned"

_BAD_NUMBER = " OR ".join(
    f"({field} IS NOT NULL AND {number(field)} IS NULL)"
    for field in ('"education.num"', *CONTINUOUS[1:])
)

CSV_LOAD_WITH_QUARANTINE = f"""
WITH {CSV_FIELDS},
verdicts AS (
    SELECT file_id, income,
        CASE WHEN field_count <> 14 THEN 'bad_field_count' WHEN {_BAD_NUMBER} THEN 'bad_number'
             WHEN income IN ('<=50K', '>50K') THEN 'loaded' ELSE 'bad_income' END AS verdict
    FROM fields)
SELECT file_id, count(verdict) AS data_lines,
    {verdict_counts_sql("bad_field_count", "bad_number", "bad_income", "loaded")},
    count(*) FILTER (verdict = 'loaded' AND income = '>50K') AS positives
FROM (SELECT DISTINCT file_id FROM census_lines) LEFT JOIN verdicts USING (file_id) GROUP BY file_id"""

CENSUS_CSV_TO_TRAINING_TABLE = f"""
WITH {CSV_CLEANED}, {encoding_ctes("cleaned", "cleaned", "line_id")}
SELECT line_id, slot, slot_value, label, (SELECT width FROM size) AS width
FROM slots JOIN cleaned USING (line_id)"""

_PROFILE = """
SELECT '{name}' AS column_name, count(*) AS n, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count,
    (SELECT {name}::VARCHAR FROM census_records WHERE {name} IS NOT NULL
     GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_value,
    (SELECT coalesce(max(k), 0) FROM (SELECT count({name}) AS k FROM census_records GROUP BY {name})) AS top_count,
"""
_NO_RANGE = "NULL::INT AS min_value, NULL::INT AS max_value, NULL::DOUBLE AS mean_value FROM census_records"
_RANGE = "min({name}), max({name}), avg({name}) FROM census_records"

COLUMN_PROFILE = f"""
{render_for_each(_PROFILE + _NO_RANGE, (*CATEGORICAL, "income"), " UNION ALL ")}
UNION ALL {render_for_each(_PROFILE + _RANGE, CONTINUOUS, " UNION ALL ")}"""

LABEL_AUDIT = f"""
WITH {RECORDS}
SELECT income, label,
    CASE WHEN income IS NULL THEN 'missing' WHEN income IN ('<=50K', '>50K') THEN 'clean'
         ELSE CASE replace(replace(replace(income, ' ', ''), '.', ''), 'k', 'K')
              WHEN '<=50K' THEN 'misspelt_low' WHEN '>50K' THEN 'misspelt_high' ELSE 'other' END END AS verdict,
    count(*) AS n, count(*) / (SELECT count(*) FROM records) AS share
FROM records GROUP BY income, label"""

IMPUTE_MEAN = f"""
SELECT record_id, {render_for_each("coalesce({name}, avg({name}) OVER (), 0) AS {name}_imputed", CONTINUOUS)},
    {render_for_each("({name} IS NULL)::INT", CONTINUOUS, " + ")} AS filled
FROM census_records"""

CATEGORY_VOCABULARY = f"""
WITH {RECORDS} SELECT feature, category, n, positives, category_index, slot FROM ({vocabulary("records")})"""

INDEX_CATEGORIES = f"""
WITH {RECORDS}, vocabulary AS ({vocabulary("records")})
SELECT record_id, {render_for_each("max(category_index) FILTER (feature = '{name}')::DOUBLE AS {name}_indexed", CATEGORICAL)}
FROM ({unpivot_categorical_sql("records", "record_id")}) JOIN vocabulary USING (feature, category) GROUP BY record_id"""

ENCODE_ARRIVALS = f"""
WITH {RECORDS}, {DISTINCT_ARRIVALS}, {encoding_ctes("records", "arrivals", "arrival_id")},
novelty AS (
    SELECT arrival_id, (count(*) - count(n))::INT AS unseen
    FROM ({unpivot_categorical_sql("arrivals", "arrival_id")}) LEFT JOIN vocabulary USING (feature, category)
    GROUP BY arrival_id)
SELECT arrival_id, slot, slot_value, unseen, (SELECT width FROM size) AS width
FROM slots JOIN novelty USING (arrival_id)"""

FEATURE_CUT_POINTS = f"""
WITH {RECORDS},
counted AS (
    SELECT feature, value, sum(count(*)) OVER (PARTITION BY feature)::BIGINT AS m,
        sum(count(*)) OVER (PARTITION BY feature ORDER BY value)::BIGINT AS rows_up_to,
        sum(sum(label)) OVER (PARTITION BY feature ORDER BY value)::BIGINT AS positives_up_to
    FROM ({unpivot_continuous_sql("records", "label")}) WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, cut_no::INT AS cut_no, m, value::INT AS cut_value, rows_up_to, positives_up_to
FROM counted JOIN range(1, 32) cuts(cut_no) ON rows_up_to * 32 >= cut_no * m
QUALIFY row_number() OVER (PARTITION BY feature, cut_no ORDER BY value) = 1"""

_FILLED_NUMBERS = f"""numbers AS (
    SELECT feature, label, coalesce(value, avg(value) OVER (PARTITION BY feature), 0) AS value
    FROM ({unpivot_continuous_sql("records", "label")}))"""

GINI_BEST_SPLITS = f"""
WITH {RECORDS}, {_FILLED_NUMBERS},
sides AS (
    SELECT feature, category, NULL::DOUBLE AS threshold, count(*) AS left_rows, sum(label) AS left_positives
    FROM ({unpivot_categorical_sql("records", "label")}) GROUP BY feature, category
    UNION ALL
    SELECT feature, NULL, value, sum(count(*)) OVER up_to, sum(sum(label)) OVER up_to
    FROM numbers GROUP BY feature, value WINDOW up_to AS (PARTITION BY feature ORDER BY value)),
candidates AS (
    SELECT feature, category, threshold, left_rows::BIGINT AS left_rows, left_positives::BIGINT AS left_positives,
        2 * (p / n) * (1 - p / n) - 2 * left_positives * (1 - left_positives / left_rows) / n
        - 2 * (p - left_positives) * (1 - (p - left_positives) / (n - left_rows)) / n AS gain
    FROM sides, (SELECT count(*) AS n, sum(label) AS p FROM records) WHERE left_rows < n
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)
SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY feature ORDER BY category, threshold) = 1"""

BOOSTING_MISSING_DIRECTION = f"""
WITH {RECORDS}, {_FILLED_NUMBERS},
wholes AS (
    SELECT feature, sum(0.5 - label)::DOUBLE AS g, count(*) / 4 AS h, count(*) FILTER (value = 0) AS missing_rows,
        coalesce(sum(0.5 - label) FILTER (value = 0), 0)::DOUBLE AS missing_g
    FROM numbers GROUP BY feature),
lower AS (
    SELECT feature, value AS threshold, sum(sum(0.5 - label)) OVER up_to AS g, sum(count(*)) OVER up_to / 4 AS h
    FROM numbers WHERE value <> 0 GROUP BY feature, value WINDOW up_to AS (PARTITION BY feature ORDER BY value)),
sides AS (
    SELECT feature, threshold, missing_left, missing_rows, w.g, w.h,
        l.g + missing_left::INT * missing_g AS gl, l.h + missing_left::INT * missing_rows / 4 AS hl,
        w.g - gl AS gr, w.h - hl AS hr
    FROM lower l JOIN wholes w USING (feature), (VALUES (true), (false)) directions(missing_left)),
candidates AS (
    SELECT feature, threshold, missing_left, missing_rows,
        (gl * gl / (hl + 1) + gr * gr / (hr + 1) - g * g / (h + 1)) / 2 - 0.5 AS gain,
        -0.3 * gl / (hl + 1) AS left_value, -0.3 * gr / (hr + 1) AS right_value
    FROM sides WHERE hl >= 1 AND hr >= 1 QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-9)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, missing_left DESC) = 1"""

_NULL_COUNTS = render_for_each(
    "SELECT month_start, '{name}' AS feature, count(*) AS n, count(*) - count({name}) AS null_count "
    "FROM dated GROUP BY month_start",
    (*CATEGORICAL, *CONTINUOUS),
    " UNION ALL ",
)

FEATURE_DRIFT_BY_MONTH = f"""
WITH {DISTINCT_ARRIVALS},
dated AS (
    SELECT *, date_trunc('month', collected_at)::DATE AS month_start FROM arrivals WHERE collected_at IS NOT NULL),
both_sides AS (
    SELECT month_start, true AS is_new, {render_for_each("{name}", (*CATEGORICAL, *CONTINUOUS))} FROM dated
    UNION ALL
    SELECT month_start, false, {render_for_each("{name}", (*CATEGORICAL, *CONTINUOUS))}
    FROM census_records, (SELECT DISTINCT month_start FROM dated)),
category_gaps AS (
    SELECT month_start, feature,
        count(*) FILTER (is_new) / nullif(sum(count(*) FILTER (is_new)) OVER whole, 0)
        - count(*) FILTER (NOT is_new) / nullif(sum(count(*) FILTER (NOT is_new)) OVER whole, 0) AS gap
    FROM ({unpivot_categorical_sql("both_sides", "month_start, is_new")}) GROUP BY month_start, feature, category
    WINDOW whole AS (PARTITION BY month_start, feature)),
number_gaps AS (
    SELECT month_start, feature,
        sum(count(*) FILTER (is_new)) OVER up_to / nullif(sum(count(*) FILTER (is_new)) OVER whole, 0)
        - sum(count(*) FILTER (NOT is_new)) OVER up_to / nullif(sum(count(*) FILTER (NOT is_new)) OVER whole, 0) AS gap
    FROM ({unpivot_continuous_sql("both_sides", "month_start, is_new")}) WHERE value IS NOT NULL
    GROUP BY month_start, feature, value
    WINDOW whole AS (PARTITION BY month_start, feature), up_to AS (PARTITION BY month_start, feature ORDER BY value)),
distances AS (
    SELECT month_start, feature, sum(abs(gap)) / 2 AS distance FROM category_gaps GROUP BY ALL
    UNION ALL SELECT month_start, feature, max(abs(gap)) FROM number_gaps GROUP BY ALL)
SELECT * FROM ({_NULL_COUNTS}) LEFT JOIN distances USING (month_start, feature)"""
