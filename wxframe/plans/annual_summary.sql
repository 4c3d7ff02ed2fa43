-- Annual summary per station and year from the display rows.
WITH display AS ({month_measures})
SELECT station_id, year,
       round_even(CAST(sum(CAST(temp_avg AS DECIMAL(18,3))) AS DOUBLE) / count(temp_avg) * 100, 0) / 100 AS avg_temp,
       max(temp_max) AS max_temp, min(temp_min) AS min_temp,
       round_even(CAST(sum(CAST(rainfall AS DECIMAL(18,3))) AS DOUBLE) * 100, 0) / 100 AS total_rain,
       round_even(CAST(sum(CAST(humidity AS DECIMAL(18,3))) AS DOUBLE) / count(humidity) * 100, 0) / 100 AS avg_humidity,
       round_even(CAST(sum(CAST(wind_speed AS DECIMAL(18,3))) AS DOUBLE) / count(wind_speed) * 100, 0) / 100 AS avg_wind
FROM display GROUP BY station_id, year
