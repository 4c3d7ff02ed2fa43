-- Both sides of the comparison of 'port-calloway' and 'elmsbury' in their latest common year.
WITH disp AS ({month_measures}),
summ AS ({annual_summary}),
sides AS (
    SELECT 1 AS side, city_key, station_id FROM city_map
    WHERE city_key = 'port-calloway' AND station_id IN (SELECT station_id FROM station_registry)
    UNION ALL
    SELECT 2 AS side, city_key, station_id FROM city_map
    WHERE city_key = 'elmsbury' AND station_id IN (SELECT station_id FROM station_registry)
),
sy AS (SELECT DISTINCT s.side, year(d.obs_date) AS y FROM sides s JOIN daily_loaded d ON d.station_id = s.station_id),
common AS (SELECT y FROM sy GROUP BY y HAVING count(DISTINCT side) = 2),
pick AS (SELECT CAST(max(y) AS INTEGER) AS selected_year FROM common HAVING max(y) IS NOT NULL)
SELECT s.side, s.city_key, s.station_id, p.selected_year, d.month_name, d.month_index, d.temp_min, d.temp_max, d.temp_avg,
       d.rainfall, d.humidity, d.wind_speed, su.avg_temp, su.max_temp, su.min_temp, su.total_rain, su.avg_humidity, su.avg_wind
FROM sides s CROSS JOIN pick p
JOIN disp d ON d.station_id = s.station_id AND d.year = p.selected_year
JOIN summ su ON su.station_id = s.station_id AND su.year = p.selected_year
