-- Station 1's days in date order, measures as doubles.
SELECT obs_date, CAST(rain_mm AS DOUBLE) AS rain_mm, CAST(max_temp_c AS DOUBLE) AS max_temp_c,
       CAST(min_temp_c AS DOUBLE) AS min_temp_c, CAST(max_humidity_pct AS DOUBLE) AS max_humidity_pct,
       CAST(min_humidity_pct AS DOUBLE) AS min_humidity_pct, CAST(avg_wind_speed_mps AS DOUBLE) AS avg_wind_speed_mps
FROM daily_loaded WHERE station_id = 1 ORDER BY obs_date
