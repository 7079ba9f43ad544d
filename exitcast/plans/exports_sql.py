"""DuckDB reference queries for the CSV jobs, parsing and validating each field individually."""

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

# ``fields`` holds a line's unquoted values, or null if its quoting is malformed.
_SPLIT_LINES = f"""(
    SELECT file_id, line_no, line_text,
           CASE WHEN regexp_full_match(line_text, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
               regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
           ) END AS fields
    FROM csv_lines
)"""

VALIDATED_LINES = f"""(
    SELECT file_id, line_no, fields, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN fields IS NULL OR len(fields) <> 40 THEN 'malformed'
        WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') OR try_cast(fields[2] AS BIGINT) IS NULL
          OR len(list_filter(fields[10:39], lambda f: NOT regexp_full_match(f, '(-?[0-9]+([.][0-9]+)?)?'))) > 0
          OR fields[40] NOT IN ('', '0', '1') THEN 'bad_value'
        WHEN list_contains(fields[10:39], '') THEN 'incomplete'
        WHEN fields[40] = '' THEN 'unlabelled'
        ELSE 'ok' END AS status
    FROM {_SPLIT_LINES} WHERE line_no > 1
)"""

LOADED_LINES = f"""
SELECT file_id, line_no, status, kept[2]::BIGINT AS startup_id, nullif(kept[3], '') AS company,
       nullif(kept[15], '')::DOUBLE AS funding_total_usd, nullif(kept[38], '')::DOUBLE AS avg_participants,
       nullif(kept[40], '')::INT AS acq_closed
FROM (SELECT *, CASE WHEN status IN ('incomplete', 'unlabelled', 'ok') THEN fields END AS kept FROM {VALIDATED_LINES})
"""

TYPES_BY_FILE = f"""
WITH lines AS {_SPLIT_LINES},
names AS (
    SELECT file_id, len(fields) AS width, unnest(range(len(fields)))::INT AS position, unnest(fields) AS name
    FROM lines WHERE line_no = 1 AND line_text <> ''
),
cells AS (
    SELECT file_id, len(fields) AS width, unnest(range(len(fields)))::INT AS position, unnest(fields) AS value
    FROM lines WHERE line_no > 1
)
SELECT file_id, position, name, CASE
         WHEN bool_and(regexp_full_match(filled, '-?[0-9]+') AND try_cast(filled AS INT) IS NOT NULL)
              FILTER (filled IS NOT NULL) THEN 'int'
         WHEN bool_and(regexp_full_match(filled, '-?[0-9]+') AND try_cast(filled AS BIGINT) IS NOT NULL)
              FILTER (filled IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(filled, '-?[0-9]+([.][0-9]+)?|NaN')) THEN 'double'
         WHEN bool_and(regexp_full_match(filled, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       AND try_cast(filled AS DATE) IS NOT NULL) FILTER (filled IS NOT NULL) THEN 'date'
         ELSE 'string' END AS data_type,
       count(filled) AS n_values, count(value) - count(filled) AS n_empty
FROM names LEFT JOIN (SELECT *, nullif(value, '') AS filled FROM cells) USING (file_id, width, position)
GROUP BY file_id, position, name
"""
