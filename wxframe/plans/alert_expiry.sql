-- Hours left and card text of every alert at 2026-06-01 00:00:00.
WITH a AS (SELECT DISTINCT ON (alert_id) alert_id, expires FROM weather_alerts),
d AS (SELECT alert_id, expires, epoch(expires) - epoch(TIMESTAMP '2026-06-01 00:00:00') AS secs FROM a)
SELECT alert_id, expires,
       CASE WHEN secs >= 0 THEN CAST(floor(secs / 3600) AS BIGINT) END AS hours_left,
       CASE WHEN expires IS NULL THEN NULL
            WHEN secs < 0 THEN 'Expired'
            WHEN floor(secs / 3600) < 24 THEN 'Expires in ' || CAST(floor(secs / 3600) AS BIGINT) || 'h'
            ELSE 'Expires in ' || CAST(floor(floor(secs / 3600) / 24) AS BIGINT) || 'd ' || CAST(CAST(floor(secs / 3600) AS BIGINT) % 24 AS BIGINT) || 'h' END AS text
FROM d
