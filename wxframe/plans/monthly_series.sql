-- Station 1's monthly rows of 2024 with the average temperature.
WITH monthly AS ({served_monthly})
SELECT year, month, avg_max_temp_c, avg_min_temp_c,
       CASE WHEN avg_max_temp_c IS NOT NULL AND avg_min_temp_c IS NOT NULL THEN (avg_max_temp_c + avg_min_temp_c) / 2 END AS avg_temp_c,
       total_rain_mm, avg_min_humidity_pct, avg_max_humidity_pct, avg_wind_speed_ms, days_recorded
FROM monthly WHERE station_id = 1 AND year = 2024
