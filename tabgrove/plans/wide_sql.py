"""DuckDB reference queries for the jobs in `wide`."""

from tabgrove.plans.shared_sql import LABEL, encoding_ctes
from tabgrove.plans.wide import LOCAL_OCCUPATION, SEGMENT_TREE, WIDE_CENSUS

_DEPTH = 10


def _score(rows: str, positives: str) -> str:
    """Return SQL for a node's structure score at margin 0, where each row has gradient 0.5 - label and hessian 0.25."""
    return f"(({rows}) / 2 - ({positives})) ** 2 / (({rows}) / 4 + 1)"


def _boosting_level_sql(depth: int) -> str:
    """Return CTEs that find the best split for each node at `depth` and assign its records to child nodes."""
    return f"""
splits_{depth} AS MATERIALIZED (
    SELECT node_no, slot, feature, category, threshold, missing_left,
        round(({_score("left_n", "left_p")} + {_score("n - left_n", "p - left_p")} - {_score("n", "p")}) / 2 - 0.5, 9)
            AS gain
    FROM (SELECT *, n_up_to + if(missing_left, n - n_stored, 0) AS left_n,
            p_up_to + if(missing_left, p - p_stored, 0) AS left_p
          FROM (SELECT node_no, slot, feature, category, slot_value AS threshold, unnest([true, false]) AS missing_left,
                    sum(count(*)) OVER rising AS n_up_to, sum(sum(label)) OVER rising AS p_up_to,
                    sum(count(*)) OVER whole AS n_stored, sum(sum(label)) OVER whole AS p_stored
                FROM places_{depth} JOIN slots USING (record_id) GROUP BY node_no, slot, feature, category, slot_value
                WINDOW whole AS (PARTITION BY node_no, slot),
                    rising AS (PARTITION BY node_no, slot ORDER BY slot_value))
          JOIN (SELECT node_no, count(*) AS n, sum(label) AS p FROM places_{depth} GROUP BY node_no) USING (node_no))
    WHERE least(left_n, n - left_n) >= 4 AND gain > 1e-9
    QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY gain DESC, slot, threshold, missing_left DESC) = 1),
places_{depth + 1} AS MATERIALIZED (
    SELECT record_id, label, 2 * node_no + coalesce(slot_value > threshold, NOT missing_left)::INT AS node_no
    FROM places_{depth} JOIN splits_{depth} USING (node_no) LEFT JOIN slots USING (record_id, slot))"""


def _gini_level_sql(depth: int) -> str:
    """Return CTEs like `_boosting_level_sql`, but for a Gini tree that treats an empty slot as 0 rather than missing."""
    return f"""
stored_{depth} AS MATERIALIZED (
    SELECT node_no, slot, feature, category, slot_value AS threshold, count(*) AS n_at, sum(label) AS p_at
    FROM places_{depth} JOIN slots USING (record_id) GROUP BY ALL),
totals_{depth} AS MATERIALIZED (SELECT node_no, count(*) AS n, sum(label) AS p FROM places_{depth} GROUP BY node_no),
splits_{depth} AS MATERIALIZED (
    SELECT node_no, slot, feature, category, threshold,
        round(2 * left_n * (n - left_n) / n * (left_p / left_n - (p - left_p) / (n - left_n)) ** 2, 9) AS gain
    FROM (SELECT *, sum(n_at) OVER rising AS left_n, sum(p_at) OVER rising AS left_p
          FROM (FROM stored_{depth} UNION ALL
                SELECT node_no, slot, feature, category, 0, n - sum(n_at), p - sum(p_at)
                FROM stored_{depth} JOIN totals_{depth} USING (node_no) GROUP BY node_no, slot, feature, category, n, p)
          WINDOW rising AS (PARTITION BY node_no, slot ORDER BY threshold))
    JOIN totals_{depth} USING (node_no)
    WHERE least(left_n, n - left_n) >= {SEGMENT_TREE.min_leaf_rows} AND gain > 1e-9
    QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY gain DESC, slot, threshold) = 1),
places_{depth + 1} AS MATERIALIZED (
    SELECT record_id, label, 2 * node_no + (coalesce(slot_value, 0) > threshold)::INT AS node_no
    FROM places_{depth} JOIN splits_{depth} USING (node_no) LEFT JOIN slots USING (record_id, slot))"""


def _union_levels_sql(name: str, num_levels: int) -> str:
    return " UNION ALL ".join(f"FROM {name}_{depth}" for depth in range(num_levels))


_AT_ROOT = f"""
records AS (
    SELECT *, {LABEL} AS label,
        to_json([district_id::VARCHAR, coalesce(occupation, 'unknown')])::VARCHAR AS {LOCAL_OCCUPATION}
    FROM census_records),
{encoding_ctes("records", "records", "record_id", WIDE_CENSUS.categorical)},
places_0 AS (SELECT record_id, label, 1 AS node_no FROM records)"""

_FIRST_TREE = f"""{_AT_ROOT},
{",".join(map(_boosting_level_sql, range(_DEPTH)))},
places AS ({_union_levels_sql("places", _DEPTH + 1)}),
splits AS ({_union_levels_sql("splits", _DEPTH)}),
nodes AS (
    SELECT node_no, coalesce(0.3 * (sum(label) - count(label) / 2) / (count(label) / 4 + 1), 0) AS node_value
    FROM (FROM places UNION ALL SELECT NULL, NULL, 1) GROUP BY node_no)"""

WIDE_VECTOR_FIRST_TREE = f"""
WITH {_FIRST_TREE}
SELECT node_no, node_value, slot, feature, category, threshold, missing_left
FROM nodes LEFT JOIN splits USING (node_no)"""

WIDE_INCOME_SEGMENTS = f"""
WITH {_AT_ROOT},
{",".join(map(_gini_level_sql, range(SEGMENT_TREE.max_depth)))},
places AS ({_union_levels_sql("places", SEGMENT_TREE.max_depth + 1)} UNION ALL SELECT NULL, NULL, 1),
splits AS ({_union_levels_sql("splits", SEGMENT_TREE.max_depth)})
SELECT node_no, high_income_share, slot, feature, category, threshold
FROM (SELECT node_no, coalesce(avg(label), 0.5) AS high_income_share FROM places GROUP BY node_no)
LEFT JOIN splits USING (node_no)"""

WIDE_VECTOR_REASONS = f"""
WITH {_FIRST_TREE},
steps AS (
    SELECT child.node_no, slot, feature, category, child.node_value - parent.node_value AS change
    FROM splits JOIN nodes parent USING (node_no) JOIN nodes child ON child.node_no // 2 = parent.node_no)
SELECT record_id, slot, feature, category, sum(change) AS part FROM places JOIN steps USING (node_no) GROUP BY ALL"""
