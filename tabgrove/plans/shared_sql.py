"""DuckDB SQL fragments shared by the queries of several jobs."""

from collections.abc import Sequence

from tabgrove.census import CENSUS_ROLES, CSV_HEADER

CATEGORICAL = CENSUS_ROLES.categorical
CONTINUOUS = CENSUS_ROLES.continuous
FEATURES = ", ".join(CENSUS_ROLES.features)

LABEL = "CASE WHEN income = '<=50K' THEN 0 ELSE 1 END"
P0 = "CASE WHEN probability[1] BETWEEN 0 AND 1 THEN probability[1] END"
MCC = """(tp::DOUBLE * tn - fp::DOUBLE * fn)
    / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0)"""


def render_for_each(template: str, names, separator: str = ", ") -> str:
    """Render `template` for each name, substituting `{name}` and its 1-based position `{no}`, and join the results."""
    return separator.join(
        template.format(name=name, no=position)
        for position, name in enumerate(names, 1)
    )


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def loss(label_col: str = "label", p0: str = "p0", p1: str | None = None) -> str:
    """Return SQL for the per-row log loss, which is null if the label is invalid or `p0` is null."""
    return f"""CASE WHEN {label_col} IN (0, 1) AND {p0} IS NOT NULL
        THEN -ln(greatest(CASE WHEN {label_col} = 0 THEN {p0} ELSE {p1 or f"1 - {p0}"} END, 1e-15)) END"""


def cells(label_col: str = "label", prediction_col: str = "prediction") -> str:
    """Return SQL aggregates for the four confusion matrix counts."""
    return f"""count(*) FILTER ({label_col} = 1 AND {prediction_col} = 1) AS tp,
        count(*) FILTER ({label_col} = 0 AND {prediction_col} = 1) AS fp,
        count(*) FILTER ({label_col} = 1 AND {prediction_col} = 0) AS fn,
        count(*) FILTER ({label_col} = 0 AND {prediction_col} = 0) AS tn"""


def outcome(label_col: str = "label") -> str:
    """Return SQL that classifies a row as `tp`, `fp`, `fn`, `tn` or `none`."""
    return f"""CASE WHEN {label_col} = 1 AND prediction = 1 THEN 'tp' WHEN {label_col} = 0 AND prediction = 1 THEN 'fp'
        WHEN {label_col} = 1 AND prediction = 0 THEN 'fn' WHEN {label_col} = 0 AND prediction = 0 THEN 'tn'
        ELSE 'none' END"""


def verdict_counts_sql(*verdicts: str) -> str:
    """Return SQL aggregates that count the rows with each given `verdict` value."""
    return render_for_each("count(*) FILTER (verdict = '{name}') AS {name}", verdicts)


def report(scores_table: str, group_key: str, loss_expr: str = loss()) -> str:
    """Return a query for the classification report of `scores_table`, grouped by `group_key`."""
    return f"""
SELECT {group_key}, n, tp, fp, fn, tn, accuracy, greatest(share, 1 - share) AS majority_baseline, log_loss, {MCC} AS mcc
FROM (SELECT {group_key}, count(*) AS n, {cells()},
        count(*) FILTER (label = prediction) / count(*) AS accuracy,
        count(*) FILTER (label = 1) / count(*) AS share, avg({loss_expr}) AS log_loss
      FROM {scores_table} GROUP BY {group_key})"""


def unpivot_categorical_sql(
    table: str, keep_cols: str, categorical_cols: Sequence[str] = CATEGORICAL
) -> str:
    """Return a query that unpivots the categorical features of `table`, replacing nulls with `unknown`."""
    return render_for_each(
        f"SELECT {keep_cols}, {{no}} AS feature_no, '{{name}}' AS feature, "
        f"coalesce({{name}}, 'unknown') AS category FROM {table}",
        categorical_cols,
        " UNION ALL ",
    )


def unpivot_continuous_sql(table: str, keep_cols: str) -> str:
    """Return a query that unpivots the continuous features of `table`."""
    return render_for_each(
        f"SELECT {keep_cols}, {{no}} AS feature_no, '{{name}}' AS feature, {{name}}::DOUBLE AS value FROM {table}",
        CONTINUOUS,
        " UNION ALL ",
    )


def vocabulary(table: str, categorical_cols: Sequence[str] = CATEGORICAL) -> str:
    """Return a query for the categories in `table` with their counts, indices and vector slots."""
    return f"""
SELECT *, CASE WHEN has_slot THEN (sum(has_slot::INT) OVER (ORDER BY feature_no, category_index) - 1)::INT END AS slot
FROM (SELECT feature_no, feature, category, count(*) AS n, sum(label)::BIGINT AS positives,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
        category_index < count(*) OVER (PARTITION BY feature) - 1 AS has_slot
      FROM ({unpivot_categorical_sql(table, "label", categorical_cols)}) GROUP BY feature_no, feature, category)"""


def encoding_ctes(
    fit_table: str, table: str, key: str, categorical_cols: Sequence[str] = CATEGORICAL
) -> str:
    """Return the CTEs `vocabulary`, `size` and `means`, fitted on `fit_table`, and `slots`, the non-zero slots of `table`."""
    return f"""
vocabulary AS ({vocabulary(fit_table, categorical_cols)}),
size AS (SELECT count(slot)::INT + {len(CONTINUOUS)} AS width FROM vocabulary),
means AS (SELECT feature, avg(value) AS mean FROM ({unpivot_continuous_sql(fit_table, "label")}) GROUP BY feature),
slots AS (
    SELECT {key}, slot, feature, category, 1::DOUBLE AS slot_value
    FROM ({unpivot_categorical_sql(table, key, categorical_cols)}) JOIN vocabulary USING (feature, category) WHERE has_slot
    UNION ALL
    SELECT {key}, (SELECT width FROM size) - {len(CONTINUOUS) + 1} + feature_no, feature, NULL, coalesce(value, mean, 0)
    FROM ({unpivot_continuous_sql(table, key)}) LEFT JOIN means USING (feature) WHERE coalesce(value, mean, 0) <> 0)"""


def tree_traversal_ctes(
    table: str, key: str, nodes_table: str, zero_is_missing: bool
) -> str:
    """Return CTEs for each row's path through each tree (`_steps`, recursive) and its leaf value (`_ends`).

    Both CTE names are prefixed with `nodes_table`.
    """
    categorical_case = "WHEN '{name}' THEN (coalesce(r.{name}, 'unknown') IS NOT DISTINCT FROM n.category)::INT"
    continuous_case = "WHEN '{name}' THEN coalesce(r.{name}, n.fill_value)"
    feature_value = f"CASE n.feature {render_for_each(categorical_case, CATEGORICAL, ' ')} {render_for_each(continuous_case, CONTINUOUS, ' ')} END"
    goes_right = f"{feature_value} > n.threshold"
    if zero_is_missing:
        goes_right = f"CASE WHEN {feature_value} = 0 THEN NOT n.missing_left ELSE {goes_right} END"
    return f"""
{nodes_table}_steps AS (
    SELECT r.{key}, n.tree_no, n.node_no::BIGINT AS node_no, n.node_value FROM {table} r, {nodes_table} n WHERE n.node_no = 1
    UNION ALL
    SELECT s.{key}, s.tree_no, child.node_no, child.node_value
    FROM (SELECT s.{key}, s.tree_no, 2 * s.node_no + ({goes_right})::INT AS next_no
          FROM {nodes_table}_steps s JOIN {nodes_table} n USING (tree_no, node_no) JOIN {table} r USING ({key})) s
    JOIN {nodes_table} child ON child.tree_no = s.tree_no AND child.node_no = s.next_no),
{nodes_table}_ends AS (
    SELECT {key}, tree_no, arg_max(node_value, node_no) AS node_value FROM {nodes_table}_steps GROUP BY ALL)"""


RECORDS = f"records AS (SELECT *, {LABEL} AS label FROM census_records)"
SCORES = f"scores AS (SELECT *, {P0} AS p0 FROM score_log)"
DISTINCT_SCORES = (
    f"scores AS (SELECT DISTINCT ON (score_id) *, {P0} AS p0 FROM score_log)"
)
DISTINCT_ARRIVALS = (
    "arrivals AS (SELECT DISTINCT ON (arrival_id) * FROM census_arrivals)"
)

LATEST_ARRIVALS = """latest AS (
    SELECT * FROM census_arrivals WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC, arrival_id DESC) = 1)"""

_UNQUOTED_FIELD = (
    r"""nullif(regexp_replace(parts[{no}], '^"(.*)"$', '\1'), '') AS "{name}" """
)

CSV_FIELDS = f"""fields AS (
    SELECT line_id, file_id, line_no, len(parts) AS field_count, {render_for_each(_UNQUOTED_FIELD, CSV_HEADER)}
    FROM (SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS parts
          FROM census_lines WHERE line_no > 1 AND trim(line, ' ') <> ''))"""

CSV_CLEANED = f"""{CSV_FIELDS},
cleaned AS (
    SELECT line_id, file_id, {LABEL} AS label, {render_for_each("coalesce({name}, 'unknown') AS {name}", CATEGORICAL)},
        {", ".join(f"{number(name)} AS {name}" for name in CONTINUOUS)}
    FROM (SELECT *, "education.num" AS year_education FROM fields))"""
