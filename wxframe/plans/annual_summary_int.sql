-- Whole-number annual summary per station and year (x.5 rounds up).
WITH display AS ({month_measures})
SELECT station_id, year,
       CAST(floor(CAST(sum(CAST(temp_avg AS DECIMAL(18,3))) AS DOUBLE) / count(temp_avg) + 0.5) AS BIGINT) AS avg_temp,
       max(temp_max) AS max_temp, min(temp_min) AS min_temp,
       CAST(floor(CAST(sum(CAST(rainfall AS DECIMAL(18,3))) AS DOUBLE) + 0.5) AS BIGINT) AS total_rain,
       CAST(floor(CAST(sum(CAST(humidity AS DECIMAL(18,3))) AS DOUBLE) / count(humidity) + 0.5) AS BIGINT) AS avg_humidity,
       CAST(floor(CAST(sum(CAST(wind_speed AS DECIMAL(18,3))) AS DOUBLE) / count(wind_speed) + 0.5) AS BIGINT) AS avg_wind
FROM display GROUP BY station_id, year
