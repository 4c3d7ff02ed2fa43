-- Served monthly rows of daily_loaded: exact means (decimal sum / count), rain total, day count; 2 decimals half to even.
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       round_even(CAST(sum(max_temp_c) AS DOUBLE) / count(max_temp_c) * 100, 0) / 100 AS avg_max_temp_c,
       round_even(CAST(sum(min_temp_c) AS DOUBLE) / count(min_temp_c) * 100, 0) / 100 AS avg_min_temp_c,
       round_even(coalesce(CAST(sum(rain_mm) AS DOUBLE), 0.0) * 100, 0) / 100 AS total_rain_mm,
       round_even(CAST(sum(min_humidity_pct) AS DOUBLE) / count(min_humidity_pct) * 100, 0) / 100 AS avg_min_humidity_pct,
       round_even(CAST(sum(max_humidity_pct) AS DOUBLE) / count(max_humidity_pct) * 100, 0) / 100 AS avg_max_humidity_pct,
       round_even(CAST(sum(avg_wind_speed_mps) AS DOUBLE) / count(avg_wind_speed_mps) * 100, 0) / 100 AS avg_wind_speed_ms,
       CAST(count(*) AS BIGINT) AS days_recorded
FROM daily_loaded
GROUP BY station_id, year(obs_date), month(obs_date)
