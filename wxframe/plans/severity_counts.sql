-- Distinct alerts per severity plus a total.
WITH a AS (SELECT DISTINCT alert_id, severity FROM weather_alerts),
lv(severity) AS (VALUES ('low'), ('moderate'), ('high'), ('extreme'))
SELECT lv.severity, CAST(count(a.alert_id) AS BIGINT) AS alerts FROM lv LEFT JOIN a ON a.severity = lv.severity GROUP BY lv.severity
UNION ALL SELECT 'total', CAST(count(DISTINCT alert_id) AS BIGINT) FROM weather_alerts
