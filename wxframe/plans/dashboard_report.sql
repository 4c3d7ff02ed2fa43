-- Dashboard rows of the default station and its latest year, with the annual summary.
WITH monthly AS ({served_monthly}),
summ AS ({annual_summary}),
sel AS (SELECT CASE WHEN bool_or(station_id = 1) THEN CAST(1 AS BIGINT) ELSE min(station_id) END AS sid FROM station_registry),
yr AS (SELECT CAST(max(year(obs_date)) AS INTEGER) AS y FROM daily_loaded WHERE station_id = (SELECT sid FROM sel))
SELECT sel.sid AS selected_station_id, yr.y AS selected_year, m.year, m.month, m.avg_max_temp_c, m.avg_min_temp_c,
       CASE WHEN m.avg_max_temp_c IS NOT NULL AND m.avg_min_temp_c IS NOT NULL THEN (m.avg_max_temp_c + m.avg_min_temp_c) / 2 END AS avg_temp_c,
       m.total_rain_mm, m.avg_min_humidity_pct, m.avg_max_humidity_pct, m.avg_wind_speed_ms, m.days_recorded,
       s.avg_temp, s.max_temp, s.min_temp, s.total_rain, s.avg_humidity, s.avg_wind
FROM monthly m JOIN sel ON m.station_id = sel.sid JOIN yr ON m.year = yr.y
LEFT JOIN summ s ON s.station_id = m.station_id AND s.year = m.year
