-- Display form of every served monthly row.
WITH monthly AS ({served_monthly})
SELECT station_id, year, month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       CAST(month - 1 AS INTEGER) AS month_index,
       avg_min_temp_c AS temp_min, avg_max_temp_c AS temp_max,
       CASE WHEN avg_max_temp_c IS NOT NULL AND avg_min_temp_c IS NOT NULL THEN (avg_max_temp_c + avg_min_temp_c) / 2 END AS temp_avg,
       total_rain_mm AS rainfall,
       round_even(CASE WHEN avg_min_humidity_pct IS NOT NULL AND avg_max_humidity_pct IS NOT NULL
                       THEN (avg_min_humidity_pct + avg_max_humidity_pct) / 2 END * 100, 0) / 100 AS humidity,
       round_even(avg_wind_speed_ms * 3.6 * 100, 0) / 100 AS wind_speed
FROM monthly
