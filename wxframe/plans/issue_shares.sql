-- Stations per catalogue issue class, all four classes, with their share.
WITH cat AS ({station_catalog}),
lv(issue) AS (VALUES ('No'), ('Station Stopped'), ('Not enough data'), ('Coverage')),
c AS (SELECT issue, count(*) AS n FROM cat GROUP BY issue),
t AS (SELECT count(*) AS total FROM cat)
SELECT lv.issue, CAST(coalesce(c.n, 0) AS BIGINT) AS stations, CAST(t.total AS BIGINT) AS total,
       CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.n, 0) / t.total END AS pct
FROM lv LEFT JOIN c ON c.issue = lv.issue CROSS JOIN t
