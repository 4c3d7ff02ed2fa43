-- Side-1 months of the comparison with both cities' values.
WITH r AS ({compare_report})
SELECT a.month_name, a.month_index, a.temp_avg AS city1_temp_avg, b.temp_avg AS city2_temp_avg,
       a.rainfall AS city1_rainfall, b.rainfall AS city2_rainfall, a.humidity AS city1_humidity, b.humidity AS city2_humidity,
       a.wind_speed AS city1_wind_speed, b.wind_speed AS city2_wind_speed
FROM r a LEFT JOIN r b ON b.side = 2 AND b.month_index = a.month_index
WHERE a.side = 1
