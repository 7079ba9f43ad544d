"""DuckDB reference queries that compute exact results for the profiling jobs."""

from exitcast.plans.shared_sql import (
    CHANGE_MONTH,
    CHANGES,
    EXAMPLES,
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURE_TABLE,
    feature_values,
    segment,
)

_NAMES = f"list_append({FEATURE_NAMES}, 'acq_closed')"
_VALUES = f"list_append({FEATURE_LIST}, acq_closed::DOUBLE)"

CLASS_BALANCE = """
SELECT acq_closed, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM startups GROUP BY acq_closed
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT row_id, unnest({_NAMES}) AS column_name, unnest({_VALUES}) AS value FROM startups)
)
SELECT column_name, count(finite) AS n_values, count(row_id) - count(value) AS n_null,
       count(value) - count(finite) AS n_non_finite, avg(finite) AS mean, stddev_samp(finite) AS stddev,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT unnest({_NAMES}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

CLASS_CONTRAST = f"""
WITH cells AS (
    SELECT feature, CASE WHEN acq_closed = 0 THEN value END AS closed,
           CASE WHEN acq_closed = 1 THEN value END AS acquired
    FROM {feature_values("startups")} WHERE isfinite(value)
)
SELECT feature, count(closed) AS n_closed, count(acquired) AS n_acquired,
       avg(closed) AS mean_closed, avg(acquired) AS mean_acquired,
       (avg(acquired) - avg(closed)) / nullif(sqrt((var_samp(closed) + var_samp(acquired)) / 2), 0) AS standardised_gap
FROM {FEATURE_TABLE} LEFT JOIN cells USING (feature)
GROUP BY feature
"""

RATES_BY_SEGMENT = f"""
SELECT ['state_category', 'state', 'category', 'total'][grouping(s, c) + 1] AS grain,
       coalesce(s, 'all') AS state, coalesce(c, 'all') AS category,
       count(*) FILTER (acq_closed = 1) AS n_acquired, count(*) FILTER (acq_closed = 0) AS n_closed,
       count(*) FILTER (acq_closed IS NULL OR acq_closed NOT IN (0, 1)) AS n_other,
       avg(acq_closed) FILTER (acq_closed IN (0, 1)) AS acquired_rate
FROM (SELECT {segment("state_code")} AS s, {segment("category_code")} AS c, acq_closed FROM startups)
GROUP BY CUBE (s, c) HAVING count(*) > 0
"""

CORRELATIONS = f"""
WITH pairs AS (SELECT i, j FROM range(1, 32) a(i) JOIN range(1, 32) b(j) ON i < j)
SELECT {_NAMES}[i] AS column_a, {_NAMES}[j] AS column_b, count(x) AS n_rows,
       CASE WHEN min(x[i]) < max(x[i]) AND min(x[j]) < max(x[j]) THEN corr(x[i], x[j]) END AS correlation
FROM pairs LEFT JOIN (SELECT {_VALUES} AS x FROM {EXAMPLES}) ON true
GROUP BY i, j
"""

BEST_SPLITS = f"""
WITH cells AS (
    SELECT feature, value, count(*) AS n, sum(acq_closed) AS acquired FROM {feature_values(EXAMPLES)} GROUP BY ALL
),
sides AS (
    SELECT feature, (value + lead(value) OVER rising) / 2 AS threshold,
           (sum(n) OVER rising)::BIGINT AS n_left, (sum(n) OVER everything)::BIGINT - n_left AS n_right,
           (sum(acquired) OVER rising)::BIGINT AS acquired_left,
           (sum(acquired) OVER everything)::BIGINT - acquired_left AS acquired_right
    FROM cells WINDOW everything AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value)
),
gains AS (
    SELECT *, (acquired_left + acquired_right) / (n_left + n_right) AS p,
           acquired_left / n_left AS l, acquired_right / n_right AS r,
           2 * p * (1 - p) - (n_left * 2 * l * (1 - l) + n_right * 2 * r * (1 - r)) / (n_left + n_right) AS gain
    FROM sides WHERE n_right > 0
),
near_best AS (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)
SELECT feature, threshold, coalesce(gain, 0) AS gain, n_left, n_right, acquired_left, acquired_right
FROM {FEATURE_TABLE} LEFT JOIN near_best USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
"""

MONTHLY_DRIFT = f"""
WITH known AS (SELECT feature, value FROM {feature_values("startups")} WHERE isfinite(value)),
incoming AS (SELECT feature, {CHANGE_MONTH} AS month_start, value FROM {feature_values(CHANGES)} WHERE isfinite(value)),
cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM known GROUP BY feature)
),
expected AS (
    SELECT feature, bin, avg((len(list_filter(cuts, lambda cut: cut < value)) = bin)::INT) AS b
    FROM known JOIN cuts USING (feature), range(10) t(bin) GROUP BY ALL
),
observed AS (
    SELECT feature, month_start, bin, count(*) AS n_values,
           avg((len(list_filter(cuts, lambda cut: cut < value)) = bin)::INT) AS a
    FROM incoming JOIN cuts USING (feature), range(10) t(bin) GROUP BY ALL
)
SELECT feature, month_start, n_values,
       sum((greatest(a, 0.0001) - greatest(b, 0.0001)) * ln(greatest(a, 0.0001) / greatest(b, 0.0001))) AS psi
FROM observed JOIN expected USING (feature, bin) GROUP BY ALL
"""
