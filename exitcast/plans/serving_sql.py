"""DuckDB reference queries for the model serving jobs."""

from exitcast.plans.shared_sql import (
    ALL_FINITE,
    CURRENT_COMPANIES,
    EXAMPLES,
    FEATURE_LIST,
    FEATURE_TABLE,
    OUTCOME_CLASS,
    SCORABLE,
    feature_values,
    logistic_scores,
    model_scores,
    segment,
    tree_scores,
)

_PROSPECTS = f"""(
    SELECT *, {FEATURE_LIST} AS features FROM {CURRENT_COMPANIES} WHERE acq_closed IS NULL AND {ALL_FINITE}
)"""

TREE_SCORES = f"""
SELECT model_id, row_id, startup_id, leaf_no, n_closed, n_acquired, probability, prediction
FROM {tree_scores(SCORABLE, "row_id")} JOIN startups USING (row_id)
"""

LOGISTIC_SCORES = f"""
SELECT model_id, row_id, startup_id, margin, probability, prediction
FROM {logistic_scores(SCORABLE, "row_id")} JOIN startups USING (row_id)
"""

TREE_IMPORTANCES = f"""
WITH nodes AS (
    SELECT *, coalesce(2 * n_closed::DOUBLE * n_acquired / nullif(n_closed + n_acquired, 0), 0) AS cost FROM tree_nodes
),
splits AS (
    SELECT n.model_id, n.feature_index, greatest(n.cost - l.cost - r.cost, 0) AS reduction
    FROM nodes n
    JOIN nodes l ON l.model_id = n.model_id AND l.node_no = 2 * n.node_no::BIGINT
    JOIN nodes r ON r.model_id = n.model_id AND r.node_no = 2 * n.node_no::BIGINT + 1
    WHERE n.feature_index BETWEEN 0 AND 29 AND n.threshold IS NOT NULL
)
SELECT model_id, feature_index, feature, count(reduction) AS n_splits,
       coalesce(sum(reduction) / nullif(sum(sum(reduction)) OVER (PARTITION BY model_id), 0), 0) AS importance
FROM (SELECT * FROM (SELECT DISTINCT model_id FROM tree_nodes), {FEATURE_TABLE})
LEFT JOIN splits USING (model_id, feature_index)
GROUP BY model_id, feature_index, feature
"""

LEAF_REPORT = f"""
SELECT model_id, leaf_no, floor(log2(leaf_no))::INT AS depth, count(*) AS n_rows, avg(acq_closed) AS actual_rate,
       probability AS trained_rate, count(*) FILTER (prediction <> acq_closed) AS n_wrong
FROM {tree_scores(EXAMPLES, "row_id")} JOIN startups USING (row_id)
GROUP BY model_id, leaf_no, probability
"""

REASON_CODES = f"""
WITH distances AS (
    SELECT row_id, startup_id, acq_closed, feature, value, value - avg(value) OVER (PARTITION BY feature) AS distance
    FROM {feature_values(SCORABLE)}
),
terms AS (
    SELECT m.model_id, d.*, f.feature_index, coalesce(w.weight, 0) * distance AS contribution
    FROM distances d JOIN {FEATURE_TABLE} f USING (feature)
    JOIN saved_models m ON m.model = 'logistic' AND m.stage = 'live'
    LEFT JOIN logistic_weights w ON w.model_id = m.model_id AND w.feature_index = f.feature_index
    WHERE acq_closed IS NULL
)
SELECT model_id, row_id,
       (row_number() OVER (PARTITION BY model_id, row_id ORDER BY abs(contribution) DESC, feature_index))::INT
           AS reason_rank,
       startup_id, feature, value AS feature_value, contribution
FROM terms QUALIFY reason_rank <= 3
"""

TOP_PROSPECTS = f"""
SELECT model_id, state,
       (row_number() OVER (PARTITION BY model_id, state ORDER BY margin DESC, startup_id))::INT AS position,
       startup_id, company, probability
FROM {logistic_scores(_PROSPECTS, "row_id")}
JOIN (SELECT row_id, startup_id, company, {segment("state_code")} AS state FROM startups) USING (row_id)
JOIN saved_models USING (model_id)
WHERE stage = 'live' QUALIFY position <= 20
"""

MODEL_COMPARISON = f"""
WITH verdicts AS (
    SELECT model_id, prediction = acq_closed AS is_right
    FROM {model_scores(EXAMPLES, "row_id")} JOIN startups USING (row_id)
),
results AS (
    SELECT model_id, model, stage, count(is_right) AS n_rows, count(*) FILTER (is_right) AS n_correct,
           avg(is_right::INT) AS accuracy
    FROM saved_models LEFT JOIN verdicts USING (model_id)
    WHERE model = 'logistic' OR (model = 'tree' AND model_id IN (SELECT model_id FROM tree_nodes WHERE node_no = 1))
    GROUP BY ALL
)
SELECT *, model_id IS NOT DISTINCT FROM (
    SELECT model_id FROM results WHERE stage IN ('live', 'candidate')
    ORDER BY n_correct DESC, stage = 'live' DESC, model_id LIMIT 1
) AS is_best
FROM results
"""

BACKTEST_SCORES = f"""
WITH RECURSIVE ended AS (
    SELECT startup_id, outcome_id, decided_at, ({OUTCOME_CLASS})::DOUBLE AS label
    FROM outcomes WHERE decided_at IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY startup_id ORDER BY reported_at DESC, outcome_id DESC) = 1
),
changed AS (
    SELECT * FROM ended JOIN startup_updates USING (startup_id) WHERE received_at < decided_at
    QUALIFY row_number() OVER (PARTITION BY startup_id ORDER BY changed_at DESC, update_id DESC) = 1
),
states AS (
    SELECT * FROM changed WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT * FROM ended JOIN {CURRENT_COMPANIES} USING (startup_id) ANTI JOIN changed USING (startup_id)
),
usable AS (SELECT *, {FEATURE_LIST} AS features FROM states WHERE acq_closed IS NULL AND {ALL_FINITE})
SELECT model_id, startup_id, outcome_id, update_id, label, probability, prediction
FROM {model_scores("usable", "startup_id")} JOIN usable USING (startup_id)
"""
