"""DuckDB reference queries for the expected contents of each streaming table once its feed is fully processed."""

from exitcast.plans.exports_sql import VALIDATED_LINES
from exitcast.plans.shared_sql import (
    ALL_FINITE,
    CHANGE_MONTH,
    CHANGES,
    CLASSIFIED,
    CURRENT_COMPANIES,
    FEATURE_COLUMNS,
    FEATURE_LIST,
    OUTCOME_CLASS,
    VALID_PROBABILITY,
    feature_values,
    model_scores,
)

_SCORABLE_CHANGES = (
    f"(SELECT *, {FEATURE_LIST} AS features FROM {CHANGES} WHERE {ALL_FINITE})"
)

FILE_COUNTS = f"""
SELECT file_id, count(status) AS n_lines, count(*) FILTER (status = 'ok' AND fields[40] = '1') AS n_acquired,
       count(*) FILTER (status = 'ok' AND fields[40] = '0') AS n_closed, count(*) FILTER (status <> 'ok') AS n_rejected
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN {VALIDATED_LINES} USING (file_id) GROUP BY file_id
"""

UPDATE_SCORES = f"""
SELECT update_id, model_id, model, startup_id, probability, prediction
FROM {model_scores(_SCORABLE_CHANGES, "update_id")} JOIN {CHANGES} USING (update_id) WHERE stage = 'live'
"""

LATEST_SCORES = f"""
SELECT model, startup_id, prediction_id, run_id, probability, lead(probability) OVER newest AS previous_probability
FROM (SELECT DISTINCT * FROM predictions WHERE split = 'live' AND {VALID_PROBABILITY})
WINDOW newest AS (PARTITION BY model, startup_id ORDER BY scored_at DESC, prediction_id DESC)
QUALIFY row_number() OVER newest = 1
"""

DAILY_CONFUSION = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       avg((label = prediction)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM {CLASSIFIED}) GROUP BY ALL
"""

MONTHLY_PROFILE = f"""
SELECT {CHANGE_MONTH} AS month_start, feature, count(finite) AS n_values, count(*) - count(finite) AS n_invalid,
       avg(finite) AS mean, stddev_samp(finite) AS stddev, min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM {feature_values(CHANGES)}) GROUP BY ALL
"""

MATCHED_OUTCOMES = f"""
SELECT prediction_id, outcome_id, startup_id, model, prediction, actual, prediction = actual AS is_correct
FROM (SELECT DISTINCT * FROM predictions WHERE split = 'live' AND prediction IN (0, 1))
JOIN (SELECT DISTINCT *, {OUTCOME_CLASS} AS actual FROM outcomes) USING (startup_id)
WHERE actual IS NOT NULL AND epoch_us(decided_at) - epoch_us(scored_at) BETWEEN 1 AND 90 * 86400000000
"""

CURRENT_MODELLING_TABLE = f"""
SELECT startup_id, update_id, {FEATURE_COLUMNS}, acq_closed FROM startup_updates
QUALIFY row_number() OVER (PARTITION BY startup_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
UNION ALL
SELECT startup_id, NULL, {FEATURE_COLUMNS}, acq_closed FROM {CURRENT_COMPANIES}
WHERE startup_id NOT IN (SELECT startup_id FROM startup_updates)
"""
