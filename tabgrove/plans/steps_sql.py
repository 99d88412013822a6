"""DuckDB reference queries for the jobs in `steps`."""

from tabgrove.plans.evaluation_sql import CLASSIFICATION_REPORT
from tabgrove.plans.shared_sql import (
    CATEGORICAL,
    CONTINUOUS,
    CSV_CLEANED,
    CSV_FIELDS,
    RECORDS,
    SCORES,
    render_for_each,
    encoding_ctes,
    unpivot_categorical_sql,
    outcome,
    vocabulary,
)

_ENCODED_RECORDS = f"{RECORDS}, {encoding_ctes('records', 'records', 'record_id')}"

PREVIEW_ROWS = "SELECT * FROM census_records ORDER BY record_id LIMIT 5"

ROW_COUNT = "SELECT count(*) AS n FROM census_records"

RENAME_COLUMNS = f"""
WITH {CSV_FIELDS} SELECT * EXCLUDE (field_count) RENAME ("education.num" AS year_education) FROM fields"""

DROP_COLUMNS = "SELECT * EXCLUDE (fnlwgt) FROM census_records"

BINARIZE_LABEL = f"WITH {RECORDS} SELECT record_id, income, label FROM records"

FILL_CATEGORICALS = f"""
SELECT record_id, {render_for_each("coalesce({name}, 'unknown') AS {name}", CATEGORICAL)} FROM census_records"""

CAST_NUMERICS = f"WITH {CSV_CLEANED} SELECT line_id, {render_for_each('{name}', CONTINUOUS)} FROM cleaned"

ONE_HOT_ENCODE = f"""
WITH {RECORDS}, vocabulary AS ({vocabulary("records")})
SELECT record_id,
    {render_for_each("max(category_index) FILTER (feature = '{name}' AND has_slot) AS {name}_position", CATEGORICAL)}
FROM ({unpivot_categorical_sql("records", "record_id")}) JOIN vocabulary USING (feature, category) GROUP BY record_id"""

ASSEMBLE_FEATURES = f"WITH {_ENCODED_RECORDS} SELECT * FROM slots"

SELECT_MODEL_INPUT = f"""
WITH {_ENCODED_RECORDS}
SELECT record_id, label, (SELECT width FROM size) AS width, coalesce(sum(slot_value), 0) AS slot_sum
FROM records LEFT JOIN slots USING (record_id) GROUP BY record_id, label"""

CLASS_PROBABILITY = f"WITH {SCORES} SELECT score_id, p0, 1 - p0 AS p1 FROM scores"

BIND_PREDICTIONS = (
    f"WITH {SCORES} SELECT score_id, model_name, label, prediction, p0 FROM scores"
)

FILTER_OUTCOMES = f"""
SELECT score_id, model_name, {outcome()} AS outcome FROM score_log WHERE outcome IN ('fp', 'fn')"""

ACCURACY = f"SELECT model_name, accuracy FROM ({CLASSIFICATION_REPORT})"

CONFUSION_MATRIX = f"SELECT model_name, tp, fp, fn, tn FROM ({CLASSIFICATION_REPORT})"

MAJORITY_BASELINE = (
    f"SELECT model_name, majority_baseline FROM ({CLASSIFICATION_REPORT})"
)

LOG_LOSS = f"SELECT model_name, log_loss FROM ({CLASSIFICATION_REPORT})"

MATTHEWS_CORRELATION = f"SELECT model_name, mcc FROM ({CLASSIFICATION_REPORT})"
