"""DuckDB reference queries for the evaluation jobs, computing exact results with windows over whole groups."""

from exitcast.plans.shared_sql import (
    CLASSIFIED,
    CURRENT_COMPANIES,
    OUTCOME_CLASS,
    VALID_PROBABILITY,
    segment,
)

_SCORED = f"(SELECT * FROM predictions WHERE label IN (0, 1) AND {VALID_PROBABILITY})"
_SCORED_TEST = f"(SELECT * FROM {_SCORED} WHERE split = 'test')"

FULL_REPORT = """
WITH counts AS (
    SELECT run_id, model, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
           count(*) FILTER (split = 'test' AND label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (split = 'test' AND label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (split = 'test' AND label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (split = 'test' AND label = 1 AND prediction = 1) AS tp,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tp / nullif(tp + fp, 0), 0) AS p1
    FROM predictions WHERE split IN ('train', 'test') AND label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY run_id, model
)
SELECT run_id, model, metric, item, value
FROM counts, LATERAL (VALUES
    ('rows', 'train', n_train::DOUBLE), ('rows', 'test', n_test), ('rows', 'all', n_train + n_test),
    ('confusion', '0:0', tn), ('confusion', '0:1', fp), ('confusion', '1:0', fn), ('confusion', '1:1', tp),
    ('precision', '0', p0), ('precision', '1', p1),
    ('recall', '0', tn / nullif(tn + fp, 0)), ('recall', '1', tp / nullif(tp + fn, 0)),
    ('accuracy', 'all', (tn + tp) / nullif(n_test, 0)),
    ('weighted_precision', 'all', (p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n_test, 0))
) figures(metric, item, value)
"""

CONFUSION_MATRIX = f"""
SELECT run_id, model, actual, predicted, count(*) FILTER (label = actual AND prediction = predicted) AS n_rows
FROM {CLASSIFIED}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY run_id, model, actual, predicted
"""

ACCURACY = f"""
SELECT run_id, model, n_rows, n_correct, n_correct / n_rows AS accuracy, n_majority / n_rows AS majority_rate,
       n_correct > n_majority AS beats_majority
FROM (
    SELECT run_id, model, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_correct,
           greatest(count(*) FILTER (label = 0), count(*) FILTER (label = 1)) AS n_majority
    FROM {CLASSIFIED} GROUP BY run_id, model
)
"""

CLASS_METRICS = f"""
SELECT run_id, model, class AS label, count(*) FILTER (p.label = class) AS support,
       count(*) FILTER (prediction = class) AS n_predicted,
       count(*) FILTER (p.label = class AND prediction = class) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision, n_correct / nullif(support, 0) AS recall
FROM {CLASSIFIED} p, (VALUES (0), (1)) classes(class)
GROUP BY run_id, model, class
"""

WEIGHTED_PRECISION = f"""
SELECT run_id, model, sum(support)::BIGINT AS n_rows, sum("precision" * support) / sum(support) AS weighted_precision
FROM ({CLASS_METRICS}) GROUP BY run_id, model
"""

ROC_AREA = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, model, split ORDER BY probability)
              + (count(*) OVER (PARTITION BY run_id, model, split, probability) - 1) / 2 AS mid_rank
    FROM {_SCORED} WHERE split IN ('train', 'test')
)
SELECT run_id, model, split, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_id, model, split
"""

AVERAGE_PRECISION = f"""
SELECT run_id, model, count(*) AS n_rows, avg(label) AS base_rate,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM (
    SELECT *, avg(label) OVER (PARTITION BY run_id, model ORDER BY probability DESC) AS precision_here
    FROM {_SCORED_TEST}
) GROUP BY run_id, model
"""

LIVE_SCORE_DRIFT = f"""
WITH bands AS (
    SELECT run_id, model, count(*) FILTER (split = 'test') AS n_test, count(*) FILTER (split = 'live') AS n_live,
           greatest(avg((own_band = band)::INT) FILTER (split = 'live'), 0.0001) AS a,
           greatest(avg((own_band = band)::INT) FILTER (split = 'test'), 0.0001) AS b
    FROM (SELECT *, least(floor(probability * 10), 9) AS own_band FROM predictions), range(10) t(band)
    WHERE split IN ('test', 'live') AND {VALID_PROBABILITY} GROUP BY run_id, model, band
)
SELECT run_id, model, n_test, n_live, CASE WHEN least(n_test, n_live) > 0 THEN sum((a - b) * ln(a / b)) END AS psi
FROM bands GROUP BY run_id, model, n_test, n_live
"""

SORTED_PREDICTIONS = """
SELECT row_number() OVER (ORDER BY prediction NULLS FIRST, prediction_id) AS position,
       prediction_id, run_id, model, prediction, label
FROM predictions WHERE split = 'test'
"""

THRESHOLD_SWEEP = f"""
SELECT run_id, model, pct::INT AS threshold_pct,
       count(*) FILTER (probability > pct / 100 AND label = 1) AS tp,
       count(*) FILTER (probability > pct / 100 AND label = 0) AS fp,
       count(*) FILTER (probability <= pct / 100 AND label = 1) AS fn,
       count(*) FILTER (probability <= pct / 100 AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM {_SCORED_TEST}, range(101) thresholds(pct)
GROUP BY run_id, model, pct
"""

BEST_CUTOFF = f"""
WITH candidates AS (
    SELECT run_id, model, probability AS cutoff,
           sum(label::INT) OVER at_or_above AS tp, sum(1 - label::INT) OVER at_or_above AS fp,
           sum(label::INT) OVER everything AS n_pos, sum(1 - label::INT) OVER everything AS n_neg
    FROM {_SCORED_TEST}
    WINDOW everything AS (PARTITION BY run_id, model),
           at_or_above AS (PARTITION BY run_id, model ORDER BY probability DESC)
)
SELECT run_id, model, cutoff, tp / n_pos AS recall_acquired, (n_neg - fp) / n_neg AS recall_closed,
       (recall_acquired + recall_closed) / 2 AS balanced_accuracy
FROM candidates WHERE n_pos > 0 AND n_neg > 0
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY tp * n_neg - fp * n_pos DESC, cutoff DESC) = 1
"""

CALIBRATION = f"""
SELECT run_id, model, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS actual_rate, avg((probability - label) ** 2) AS brier,
       avg(-ln(greatest(CASE WHEN label = 1 THEN probability ELSE 1 - probability END, 1e-15))) AS log_loss
FROM {_SCORED_TEST} GROUP BY ALL
"""

GAINS = f"""
WITH ranked AS (
    SELECT *, sum(label) OVER everything AS n_pos, count(*) OVER everything AS n,
           row_number() OVER (PARTITION BY run_id, model ORDER BY probability DESC, prediction_id) - 1 AS place
    FROM {_SCORED_TEST} WINDOW everything AS (PARTITION BY run_id, model)
),
deciles AS (
    SELECT run_id, model, n, n_pos, (1 + 10 * place // n)::INT AS decile, count(*) AS n_rows,
           sum(label)::BIGINT AS n_acquired, min(probability) AS min_probability
    FROM ranked GROUP BY ALL
)
SELECT run_id, model, decile, n_rows, n_acquired, min_probability,
       sum(n_acquired) OVER (PARTITION BY run_id, model ORDER BY decile) / nullif(n_pos, 0) AS cumulative_recall,
       n_acquired / n_rows / nullif(n_pos / n, 0) AS lift
FROM deciles
"""

PAIRED_COMPARISON = f"""
WITH latest AS (
    SELECT run_id, model, startup_id, label, prediction = label AS is_right FROM {CLASSIFIED}
    QUALIFY row_number() OVER (PARTITION BY run_id, model, startup_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT run_id, count(*) AS n_pairs, count(*) FILTER (t.is_right AND l.is_right) AS both_right,
       count(*) FILTER (t.is_right AND NOT l.is_right) AS only_tree_right,
       count(*) FILTER (NOT t.is_right AND l.is_right) AS only_logistic_right,
       count(*) FILTER (NOT t.is_right AND NOT l.is_right) AS both_wrong,
       (only_tree_right - only_logistic_right) ** 2 / nullif(only_tree_right + only_logistic_right, 0) AS mcnemar
FROM latest t JOIN latest l USING (run_id, startup_id, label)
WHERE t.model = 'tree' AND l.model = 'logistic' GROUP BY run_id
"""

SEGMENT_METRICS = f"""
SELECT model, dimension, segment, count(*) AS n_rows, avg((prediction = label)::INT) AS accuracy,
       avg(prediction) FILTER (label = 1) AS recall_acquired, avg(1 - prediction) FILTER (label = 0) AS recall_closed
FROM (
    SELECT model, label, prediction, unnest(['state', 'category']) AS dimension,
           unnest([{segment("state_code")}, {segment("category_code")}]) AS segment
    FROM {CLASSIFIED} LEFT JOIN {CURRENT_COMPANIES} USING (startup_id)
) GROUP BY model, dimension, segment
"""

LIVE_RESULTS = f"""
WITH known AS (
    SELECT startup_id, decided_at, {OUTCOME_CLASS} AS actual FROM outcomes
    WHERE decided_at IS NOT NULL AND actual IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY startup_id ORDER BY reported_at DESC, outcome_id DESC) = 1
)
SELECT run_id, model, count(*) AS n_predictions, count(*) FILTER (decided_at > scored_at) AS n_resolved,
       count(*) FILTER (decided_at > scored_at AND prediction = actual) AS n_correct,
       n_correct / nullif(n_resolved, 0) AS accuracy
FROM (SELECT DISTINCT * FROM predictions WHERE split = 'live' AND prediction IN (0, 1))
LEFT JOIN known USING (startup_id) GROUP BY run_id, model
"""
