"""DuckDB SQL fragments shared by several queries. Each table is exposed as a view of the same name."""

from exitcast.spec import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_LIST = "[" + ", ".join(f"{name}::DOUBLE" for name in FEATURES) + "]"
FEATURE_NAMES = "[" + ", ".join(f"'{name}'" for name in FEATURES) + "]"
ALL_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)

FEATURE_TABLE = f"(SELECT i::INT AS feature_index, {FEATURE_NAMES}[i + 1] AS feature FROM range(30) t(i))"
SCORABLE = f"(SELECT *, {FEATURE_LIST} AS features FROM startups WHERE {ALL_FINITE})"
EXAMPLES = f"(SELECT * FROM {SCORABLE} WHERE acq_closed IN (0, 1))"
CURRENT_COMPANIES = "(SELECT * FROM startups QUALIFY row_id = max(row_id) OVER (PARTITION BY startup_id))"
CHANGES = "(SELECT DISTINCT * FROM startup_updates WHERE NOT is_deleted)"
CLASSIFIED = "(SELECT * FROM predictions WHERE split = 'test' AND label IN (0, 1) AND prediction IN (0, 1))"
# Parquet statistics ignore NaN, so DuckDB may optimise away a range filter that would have excluded it.
VALID_PROBABILITY = "probability BETWEEN 0 AND 1 AND NOT isnan(probability)"
OUTCOME_CLASS = (
    "CASE lower(trim(outcome, ' ')) WHEN 'acquired' THEN 1 WHEN 'closed' THEN 0 END"
)
CHANGE_MONTH = "date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE"


def bucket(key: str) -> str:
    """Build an expression for the hash bucket of ``key`` with seed 99."""
    return f"(('0x' || substr(md5('99:' || {key}), 1, 8))::BIGINT % 10000)::INT"


def segment(column: str) -> str:
    """Build an expression that normalises a state or category code."""
    return f"coalesce(nullif(lower(trim({column}, ' ')), ''), 'unknown')"


def feature_values(relation: str) -> str:
    """Build a subquery that unpivots the features of ``relation`` into ``feature`` and ``value`` columns."""
    return f"(SELECT *, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_LIST}) AS value FROM {relation})"


def tree_scores(relation: str, key: str) -> str:
    """Build a subquery returning the terminal node and prediction for each input row and saved tree."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT r.{key}, r.features, n.model_id, n.node_no, n.feature_index, n.threshold, n.n_closed, n.n_acquired
            FROM {relation} r JOIN tree_nodes n ON n.node_no = 1
            UNION ALL
            SELECT w.{key}, w.features, n.model_id, n.node_no, n.feature_index, n.threshold, n.n_closed, n.n_acquired
            FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id
             AND n.node_no = 2 * w.node_no::BIGINT + (w.features[w.feature_index + 1] > w.threshold)::INT
            WHERE w.feature_index BETWEEN 0 AND 29
        )
        SELECT model_id, {key}, node_no AS leaf_no, n_closed, n_acquired,
               n_acquired / nullif(n_closed + n_acquired, 0) AS probability,
               (n_acquired > n_closed)::DOUBLE AS prediction
        FROM walk QUALIFY node_no = max(node_no) OVER (PARTITION BY model_id, {key})
    )"""


def logistic_scores(relation: str, key: str) -> str:
    """Build a subquery returning the margin and prediction for each input row and saved logistic model."""
    return f"""(
        SELECT *, 1 / (1 + exp(least(-margin, 709))) AS probability, (margin > 0)::DOUBLE AS prediction
        FROM (
            SELECT m.model_id, r.{key},
                   coalesce(m.intercept, 0)
                     + coalesce(sum(w.weight * r.features[w.feature_index + 1] ORDER BY w.feature_index), 0) AS margin
            FROM {relation} r JOIN saved_models m ON m.model = 'logistic'
            LEFT JOIN logistic_weights w ON w.model_id = m.model_id AND w.feature_index BETWEEN 0 AND 29
            GROUP BY m.model_id, m.intercept, r.{key}
        )
    )"""


def model_scores(relation: str, key: str) -> str:
    """Build a subquery returning the probability and prediction for each input row and saved model of either kind."""
    return f"""(
        SELECT m.model_id, m.model, m.stage, s.{key}, s.probability, s.prediction
        FROM (
            SELECT 'tree' AS model, model_id, {key}, probability, prediction FROM {tree_scores(relation, key)}
            UNION ALL
            SELECT 'logistic', model_id, {key}, probability, prediction FROM {logistic_scores(relation, key)}
        ) s JOIN saved_models m USING (model_id, model)
    )"""
