"""DuckDB reference queries for the archive jobs. Record boundaries are detected with a running quote count."""

from exitcast.plans.shared_sql import FEATURE_NAMES, FEATURE_TABLE
from exitcast.sources.archive import NUMBER_KEYS

_NUMBER = r"[-+]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][-+]?[0-9]+)?"
_MATRIX_ROW = rf"\[\s*{_NUMBER}\s+{_NUMBER}\s*\]"
_KEYS = ", ".join(
    f"('{key}', '{metric}', '{item}')" for key, (metric, item) in NUMBER_KEYS.items()
)

_PARSED = rf"""
lines AS (
    SELECT report_id, model, unnest(parts[:-2]) AS line, unnest(range(len(parts) - 1)) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM report_files)
),
closings AS (
    SELECT *, sum(length(line) - length(replace(line, '"', '')))
                  OVER (PARTITION BY report_id ORDER BY line_no) % 2 = 0 AS closes
    FROM lines
),
records AS (
    SELECT report_id, model, record_no, regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (SELECT *, sum(closes::INT) OVER (PARTITION BY report_id ORDER BY line_no) - closes::INT AS record_no
          FROM closings)
    GROUP BY ALL HAVING bool_or(closes)
),
entries AS (
    SELECT report_id, model, regexp_replace(split_part(record, ',', 1), '^"(.*)"$', '\1') AS key,
           regexp_replace(record, '^[^,]*,?', '') AS raw, regexp_replace(raw, '(?s)^"(.*)"$', '\1') AS text,
           regexp_extract_all(text, '{_NUMBER}')::DOUBLE[] AS numbers
    FROM records QUALIFY row_number() OVER (PARTITION BY report_id, key ORDER BY record_no DESC) = 1
),
finite AS (SELECT * FROM entries WHERE list_bool_and(list_transform(numbers, lambda x: isfinite(x)))),
vectors AS (
    SELECT report_id, model, indexes, numbers[len(indexes) + 2:] AS importances
    FROM (SELECT *, regexp_extract_all(regexp_extract(text, '\[[^\]]*\]'), '[0-9]+')::DOUBLE[] AS indexes FROM finite)
    WHERE key = 'Important Feature'
      AND regexp_full_match(raw, '"\(30,\[([0-9]+(,[0-9]+)*)?\],\[({_NUMBER}(,{_NUMBER})*)?\]\)"')
      AND len(numbers) = 2 * len(indexes) + 1 AND len(list_distinct(indexes)) = len(indexes)
      AND coalesce(list_max(indexes), 0) < 30
),
figures AS (
    SELECT report_id, model, metric, item, numbers[1] AS value
    FROM finite JOIN (VALUES {_KEYS}) keys(key, metric, item) USING (key) WHERE regexp_full_match(text, '{_NUMBER}')
    UNION ALL
    SELECT report_id, model, 'confusion', unnest(['0:0', '0:1', '1:0', '1:1']), unnest(numbers) FROM finite
    WHERE key = 'Confusion Matrix' AND regexp_full_match(text, '\s*\[\s*{_MATRIX_ROW}\s*{_MATRIX_ROW}\s*\]\s*')
    UNION ALL
    SELECT report_id, model, 'importance', {FEATURE_NAMES}[unnest(indexes)::INT + 1], unnest(importances) FROM vectors
)"""

ARCHIVED_METRICS = f"WITH {_PARSED} SELECT * FROM figures"

AUDIT = f"""
WITH {_PARSED},
recorded AS (SELECT report_id, map(list(metric || ' ' || item), list(value)) AS m FROM figures GROUP BY report_id),
checked AS (
    SELECT report_id, m['confusion 0:0'] AS tn, m['confusion 0:1'] AS fp, m['confusion 1:0'] AS fn,
           m['confusion 1:1'] AS tp, tn + fp + fn + tp AS total,
           m['accuracy all'] - coalesce((tn + tp) / nullif(total, 0), 0) AS gap,
           (abs(gap) > 1e-9)::INT
             + (abs(m['precision 0'] - coalesce(tn / nullif(tn + fn, 0), 0)) > 1e-9)::INT
             + (abs(m['precision 1'] - coalesce(tp / nullif(tp + fp, 0), 0)) > 1e-9)::INT
             + (abs(m['recall 0'] - coalesce(tn / nullif(tn + fp, 0), 0)) > 1e-9)::INT
             + (abs(m['recall 1'] - coalesce(tp / nullif(tp + fn, 0), 0)) > 1e-9)::INT
             + (m['rows test'] <> total)::INT + (m['rows train'] + m['rows test'] <> m['rows all'])::INT AS n_failed
    FROM report_files LEFT JOIN recorded USING (report_id)
)
SELECT report_id,
       CASE WHEN n_failed = 0 THEN 'ok' WHEN n_failed > 0 THEN 'inconsistent' ELSE 'incomplete' END AS status,
       n_failed, CASE WHEN n_failed IS NULL THEN NULL WHEN abs(gap) > 1e-9 THEN gap ELSE 0 END AS accuracy_gap
FROM checked
"""

AGGREGATED_IMPORTANCES = f"""
WITH {_PARSED},
shares AS (
    SELECT report_id, feature_index, coalesce(importances[list_position(indexes, feature_index)], 0) AS importance,
           row_number() OVER (PARTITION BY report_id ORDER BY importance DESC, feature_index) AS place
    FROM vectors, {FEATURE_TABLE} WHERE model = 'tree'
)
SELECT feature_index, feature, count(report_id) AS n_reports, count(*) FILTER (importance > 0) AS n_used,
       count(*) FILTER (importance > 0 AND place = 1) AS n_top,
       avg(importance) AS mean_importance, stddev_samp(importance) AS stddev_importance
FROM {FEATURE_TABLE} LEFT JOIN shares USING (feature_index) GROUP BY feature_index, feature
"""
