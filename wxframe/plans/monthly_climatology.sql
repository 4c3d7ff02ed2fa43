-- Long-term monthly normals per station from the served monthly rows of daily_loaded.
WITH monthly AS ({served_monthly})
SELECT station_id, month, CAST(count(*) AS BIGINT) AS years,
       round_even(CAST(sum(CAST(avg_max_temp_c AS DECIMAL(18,3))) AS DOUBLE) / count(avg_max_temp_c) * 100, 0) / 100 AS normal_max_temp_c,
       round_even(CAST(sum(CAST(avg_min_temp_c AS DECIMAL(18,3))) AS DOUBLE) / count(avg_min_temp_c) * 100, 0) / 100 AS normal_min_temp_c,
       round_even(CAST(sum(CAST(total_rain_mm AS DECIMAL(18,3))) AS DOUBLE) / count(total_rain_mm) * 100, 0) / 100 AS normal_rain_mm,
       round_even(CAST(sum(CAST(avg_min_humidity_pct AS DECIMAL(18,3))) AS DOUBLE) / count(avg_min_humidity_pct) * 100, 0) / 100 AS normal_min_humidity_pct,
       round_even(CAST(sum(CAST(avg_max_humidity_pct AS DECIMAL(18,3))) AS DOUBLE) / count(avg_max_humidity_pct) * 100, 0) / 100 AS normal_max_humidity_pct,
       round_even(CAST(sum(CAST(avg_wind_speed_ms AS DECIMAL(18,3))) AS DOUBLE) / count(avg_wind_speed_ms) * 100, 0) / 100 AS normal_wind_speed_ms
FROM monthly GROUP BY station_id, month
