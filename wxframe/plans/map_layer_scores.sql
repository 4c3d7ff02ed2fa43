-- Per supported city and map layer, the 2024 mean (whole number) and its colour-scale position.
WITH disp AS ({month_measures}),
means AS (
    SELECT station_id, CAST(sum(CAST(temp_avg AS DECIMAL(18,3))) AS DOUBLE) / count(temp_avg) AS temperature, CAST(sum(CAST(rainfall AS DECIMAL(18,3))) AS DOUBLE) / count(rainfall) AS rainfall, CAST(sum(CAST(humidity AS DECIMAL(18,3))) AS DOUBLE) / count(humidity) AS humidity, CAST(sum(CAST(wind_speed AS DECIMAL(18,3))) AS DOUBLE) / count(wind_speed) AS wind
    FROM disp WHERE year = 2024 GROUP BY station_id
),
layers(layer, lo, hi) AS (VALUES ('temperature', 8.0, 24.0), ('rainfall', 3.0, 380.0), ('humidity', 40.0, 80.0), ('wind', 11.0, 24.0)),
v AS (
    SELECT c.city_key, l.layer, l.lo, l.hi,
           CAST(coalesce(floor(CASE l.layer WHEN 'temperature' THEN m.temperature WHEN 'rainfall' THEN m.rainfall
                                            WHEN 'humidity' THEN m.humidity ELSE m.wind END + 0.5), 0) AS BIGINT) AS value
    FROM city_map c CROSS JOIN layers l LEFT JOIN means m ON m.station_id = c.station_id
    WHERE c.station_id IS NOT NULL
),
s AS (SELECT city_key, layer, value, least(greatest((value - lo) / (hi - lo), 0.0), 1.0) AS score FROM v)
SELECT city_key, layer, value, score, CASE WHEN score < 0.5 THEN 'low-mid' ELSE 'mid-high' END AS band,
       CASE WHEN score < 0.5 THEN score * 2 ELSE (score - 0.5) * 2 END AS band_position
FROM s
