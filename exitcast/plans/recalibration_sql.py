"""DuckDB reference query for calibrated live predictions, using the max-min formula for isotonic regression."""

from exitcast.plans.shared_sql import VALID_PROBABILITY

CALIBRATED_LIVE_SCORES = f"""
WITH used AS (SELECT DISTINCT * FROM predictions WHERE {VALID_PROBABILITY}),
cells AS (
    SELECT run_id, model, probability, count(*) AS n, sum(label) AS positives
    FROM used WHERE split = 'test' AND label IN (0, 1) GROUP BY ALL
),
spans AS (
    SELECT run_id, model, a.probability AS low, b.probability AS high,
           sum(b.positives) OVER rising / sum(b.n) OVER rising AS rate
    FROM cells a JOIN cells b USING (run_id, model) WHERE a.probability <= b.probability
    WINDOW rising AS (PARTITION BY run_id, model, a.probability ORDER BY b.probability)
),
fitted AS (
    SELECT run_id, model, high AS x, max(lowest) AS y
    FROM (SELECT *, min(rate) OVER (PARTITION BY run_id, model, low ORDER BY high DESC) AS lowest FROM spans)
    GROUP BY ALL
),
sizes AS (SELECT run_id, model, sum(n)::BIGINT AS n FROM cells GROUP BY ALL)
SELECT p.prediction_id, p.run_id, p.model, p.startup_id, p.probability, coalesce(s.n, 0) AS n_calibration,
       coalesce(a.y + (b.y - a.y) * ((p.probability - a.x) / nullif(b.x - a.x, 0)), a.y, b.y) AS calibrated
FROM (SELECT * FROM used WHERE split = 'live') p
ASOF LEFT JOIN fitted a ON a.run_id = p.run_id AND a.model = p.model AND p.probability >= a.x
ASOF LEFT JOIN fitted b ON b.run_id = p.run_id AND b.model = p.model AND p.probability <= b.x
LEFT JOIN sizes s ON s.run_id = p.run_id AND s.model = p.model
"""
