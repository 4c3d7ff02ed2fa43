-- Alerts of severity 'high' in any city.
SELECT DISTINCT ON (alert_id) alert_id, city_id, alert_type, severity, title, description, issued, expires, affected_areas
FROM weather_alerts WHERE severity = 'high'
