"""DuckDB SQL implementation of the source divergence audit, computed per term without joint tables."""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (
    SELECT lang, term, count(*) OVER in_lang AS v,
           1 + 1000000000 * (n + 2) // (sum(n) OVER in_lang + 2 * count(*) OVER in_lang) AS q
    FROM (SELECT lang, term, count(*)::HUGEINT AS n FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 10)
    WINDOW in_lang AS (PARTITION BY lang)
),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS MATERIALIZED (
    SELECT lang, source, term, n, q,
           1 + 1000000000 * (coalesce(n, 0) + 2) // (sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) + 2 * v) AS p
    FROM sources LEFT JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*)::HUGEINT AS n FROM tokens GROUP BY ALL) USING (lang, source, term)
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0)::BIGINT AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
