"""DuckDB reference queries for the preparation jobs."""

from exitcast.plans.shared_sql import (
    EXAMPLES,
    FEATURE_COLUMNS,
    FEATURE_LIST,
    SCORABLE,
    bucket,
    segment,
)
from exitcast.spec import (
    CATEGORY_FLAGS,
    FEATURES,
    FLAGS,
    KEY_COLUMNS,
    LABEL,
    RAW_FEATURES,
    STATE_FLAGS,
)

MODELLING_TABLE = f"SELECT row_id, startup_id, {FEATURE_COLUMNS}, acq_closed, acq_closed::DOUBLE AS label FROM startups"

MODELLING_COLUMNS = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS name,
               replace(lower(typeof(min({name}))), 'integer', 'int') AS data_type,
               count({name}) < count(*) AS has_nulls FROM startups"""
    for position, name in enumerate((*FEATURES, LABEL))
)

RULE_VIOLATIONS = f"""
WITH checked AS (
    SELECT row_id,
        list_count(x) < 30 AS null_feature,
        len(list_filter(x, lambda v: NOT isfinite(v))) > 0 AS non_finite_feature,
        acq_closed IS NULL AS no_label,
        acq_closed NOT IN (0, 1) AS bad_label,
        len(list_filter([{", ".join(FLAGS)}], lambda v: v NOT IN (0, 1))) > 0 AS bad_flag,
        0::BIGINT + {" + ".join(STATE_FLAGS)} <> 1 AS state_flags,
        0::BIGINT + {" + ".join(CATEGORY_FLAGS)} <> 1 AS category_flags,
        isfinite(x[1]) AND isfinite(x[2]) AND x[1] > x[2] AS funding_age_order,
        isfinite(x[3]) AND isfinite(x[4]) AND x[3] > x[4] AS milestone_age_order,
        least(funding_rounds, funding_total_usd, milestones) < 0 AS negative_amount,
        row_id > min(row_id) OVER (PARTITION BY startup_id) AS repeated_company
    FROM (SELECT *, {FEATURE_LIST} AS x FROM startups)
)
SELECT rule, count(*) FILTER (broken) AS n_rows, min(row_id) FILTER (broken) AS first_row_id
FROM (SELECT * FROM checked UNION ALL BY NAME SELECT NULL::BIGINT AS row_id)
     UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY rule
"""

FEATURE_VECTORS = (
    f"SELECT row_id, startup_id, features, acq_closed::DOUBLE AS label FROM {SCORABLE}"
)

FIRST_EXAMPLES = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, row_id, startup_id, features, acq_closed::DOUBLE AS label
FROM {EXAMPLES} ORDER BY row_id LIMIT 20
"""

SEEDED_SPLIT = f"""
SELECT row_id, startup_id, {bucket("startup_id")} AS bucket,
       CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS split
FROM startups
"""

SPLIT_COUNTS = f"""
SELECT split, count(row_id) AS n_rows, count(DISTINCT startup_id) AS n_companies,
       count(*) FILTER (acq_closed = 1) AS n_acquired, avg(acq_closed) AS acquired_share
FROM (VALUES ('train', 0, 6999), ('test', 7000, 9999), ('all', 0, 9999)) sides(split, low, high)
LEFT JOIN {EXAMPLES} ON {bucket("startup_id")} BETWEEN low AND high
GROUP BY split
"""

SPLIT_LEAKAGE = " UNION ALL ".join(
    f"""SELECT '{key}' AS split_by, count(*) AS n_test, count(*) FILTER (is_seen) AS n_seen,
               avg(is_seen::INT) AS seen_share
        FROM (SELECT features IN (SELECT features FROM {EXAMPLES} WHERE {bucket(key)} < 7000) AS is_seen
              FROM {EXAMPLES} WHERE {bucket(key)} >= 7000)"""
    for key in KEY_COLUMNS
)

_MEDIANS = ", ".join(
    f"coalesce(quantile_disc({name}::DOUBLE, 0.5) FILTER (isfinite({name}::DOUBLE)), 0) AS {name}"
    for name in RAW_FEATURES
)
_IS_MISSING = {name: f"isfinite(s.{name}::DOUBLE) IS NOT TRUE" for name in RAW_FEATURES}
_IMPUTED = [
    f"CASE WHEN {is_missing} THEN m.{name} ELSE s.{name}::DOUBLE END"
    for name, is_missing in _IS_MISSING.items()
]

PREPARED_COMPANIES = f"""
WITH sides AS (
    SELECT *, CASE WHEN {bucket("startup_id")} < 7000 THEN 'train' ELSE 'test' END AS split,
           coalesce(list_position(['ca', 'ny', 'ma', 'tx'], {segment("state_code")}), 5) AS state,
           coalesce(list_position(['software', 'web', 'mobile', 'enterprise', 'advertising', 'games_video',
                                   'ecommerce', 'biotech', 'consulting'], {segment("category_code")}), 10) AS category
    FROM startups
)
SELECT row_id, startup_id, split,
       [{", ".join(_IMPUTED[:7])}]
           || [(i = state)::DOUBLE FOR i IN range(1, 6)] || [(i = category)::DOUBLE FOR i IN range(1, 11)]
           || [{", ".join(_IMPUTED[7:])}] AS features,
       {" + ".join(f"({is_missing})::INT" for is_missing in _IS_MISSING.values())} AS n_filled, acq_closed::DOUBLE AS label
FROM sides s, (SELECT {_MEDIANS} FROM sides WHERE split = 'train') m
"""
