-- Three most recent extreme or high alerts.
WITH a AS (SELECT DISTINCT ON (alert_id) * FROM weather_alerts)
SELECT CAST(row_number() OVER (ORDER BY issued DESC, alert_id) AS INTEGER) AS position,
       alert_id, city_id, alert_type, severity, title, description, issued, expires, affected_areas
FROM a WHERE severity IN ('extreme', 'high') ORDER BY issued DESC, alert_id LIMIT 3
