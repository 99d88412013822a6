"""DuckDB SQL reference queries for the jobs in `serving`."""

from tabgrove.census import CENSUS_ROLES
from tabgrove.plans.shared_sql import (
    FEATURES,
    LATEST_ARRIVALS,
    RECORDS,
    render_for_each,
    loss,
    report,
    tree_traversal_ctes,
)

_FOREST_WALKS = tree_traversal_ctes(
    "records", "record_id", "forest_nodes", zero_is_missing=False
)
_BOOSTER_WALKS = tree_traversal_ctes(
    "records", "record_id", "booster_nodes", zero_is_missing=True
)
_LOSS = loss(p0="(1 - p1)", p1="p1")

STORED_FOREST_SCORES = f"""
WITH RECURSIVE {RECORDS}, {_FOREST_WALKS}
SELECT record_id, coalesce(sum(node_value), 0) AS votes, 1 - avg(node_value) AS p0, avg(node_value) AS p1,
    (p1 > 0.5)::DOUBLE AS prediction
FROM records LEFT JOIN forest_nodes_ends USING (record_id) GROUP BY record_id"""

STORED_BOOSTER_SCORES = f"""
WITH RECURSIVE {RECORDS}, {_BOOSTER_WALKS}
SELECT record_id, coalesce(sum(node_value), 0) AS margin, 1 / (1 + exp(-margin)) AS p1,
    (margin > 0)::DOUBLE AS prediction
FROM records LEFT JOIN booster_nodes_ends USING (record_id) GROUP BY record_id"""

_PART = "coalesce(sum(credit) FILTER (feature = '{name}'), 0) AS {name}_part"
_NEAR_LARGEST = "WHEN abs({name}_part) >= largest - 1e-9 THEN '{name}'"

EXPLAIN_BOOSTER_SCORES = f"""
WITH RECURSIVE forms AS (SELECT DISTINCT ON (arrival_id) * FROM census_arrivals WHERE withdrawn IS NOT TRUE),
{tree_traversal_ctes("forms", "arrival_id", "booster_nodes", zero_is_missing=True)},
credits AS (
    SELECT arrival_id, parent.feature, step.node_value - coalesce(parent.node_value, 0) AS credit
    FROM booster_nodes_steps step
    LEFT JOIN booster_nodes parent ON parent.tree_no = step.tree_no AND parent.node_no = step.node_no // 2
        AND parent.node_no > 0),
parts AS (
    SELECT arrival_id, coalesce(sum(credit) FILTER (feature IS NULL), 0) AS base, {render_for_each(_PART, CENSUS_ROLES.features)},
        coalesce(sum(credit), 0) AS margin
    FROM forms LEFT JOIN credits USING (arrival_id) GROUP BY arrival_id)
SELECT * EXCLUDE (largest),
    CASE WHEN largest <= 1e-9 THEN NULL {render_for_each(_NEAR_LARGEST, CENSUS_ROLES.features, " ")} END AS top_feature
FROM (SELECT *, greatest({render_for_each("abs({name}_part)", CENSUS_ROLES.features)}) AS largest FROM parts)"""

STORED_MODELS_COMPARISON = f"""
WITH RECURSIVE {RECORDS}, {_FOREST_WALKS}, {_BOOSTER_WALKS},
probabilities AS (
    SELECT 'random_forest' AS model, label, coalesce(avg(node_value), 0.5) AS p1
    FROM records LEFT JOIN forest_nodes_ends USING (record_id) GROUP BY record_id, label
    UNION ALL
    SELECT 'gradient_boosting', label, 1 / (1 + exp(-coalesce(sum(node_value), 0)))
    FROM records LEFT JOIN booster_nodes_ends USING (record_id) GROUP BY record_id, label),
scores AS (SELECT *, (p1 > 0.5)::INT AS prediction FROM probabilities)
SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
    coalesce(tn, 0) AS tn)
FROM (VALUES ('random_forest'), ('gradient_boosting')) models(model)
LEFT JOIN ({report("scores", "model", _LOSS)}) USING (model)"""

BOOSTER_LOSS_BY_ROUND = f"""
WITH RECURSIVE {RECORDS}, {_BOOSTER_WALKS},
margins AS (
    SELECT tree_no, label, sum(node_value) OVER (PARTITION BY record_id ORDER BY tree_no) AS margin
    FROM booster_nodes_ends JOIN records USING (record_id)),
losses AS (
    SELECT tree_no, count(*) AS n, count(*) FILTER ((margin > 0)::INT = label) AS correct, avg({_LOSS}) AS log_loss
    FROM (SELECT *, 1 / (1 + exp(-margin)) AS p1 FROM margins) GROUP BY tree_no)
SELECT *,
    tree_no = (SELECT min(tree_no) FROM losses WHERE log_loss <= (SELECT min(log_loss) FROM losses) + 1e-9) AS is_best
FROM losses"""

MERGE_ARRIVALS_INTO_RECORDS = f"""
WITH {LATEST_ARRIVALS}
SELECT record_id, 'kept' AS change, NULL::BIGINT AS arrival_id, district_id, {FEATURES}, income
FROM census_records ANTI JOIN latest USING (record_id)
UNION ALL
SELECT record_id, if(stored, 'updated', 'inserted'), arrival_id, district_id, {FEATURES}, income
FROM latest LEFT JOIN (SELECT record_id, income, true AS stored FROM census_records) USING (record_id)
WHERE withdrawn IS NOT TRUE"""

INCREMENTAL_SCORE_UPSERT = f"""
WITH RECURSIVE {LATEST_ARRIVALS}, records AS (SELECT * FROM latest WHERE withdrawn IS NOT TRUE), {_FOREST_WALKS}
SELECT record_id, arrival_id, revision, avg(node_value) AS p1, (p1 > 0.5)::DOUBLE AS prediction
FROM records LEFT JOIN forest_nodes_ends USING (record_id) GROUP BY record_id, arrival_id, revision"""
