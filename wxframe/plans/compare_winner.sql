-- Whole-number annual metrics of both compared cities, their difference and the winner.
WITH r AS ({compare_report}),
s AS (
    SELECT side, city_key,
           CAST(floor(CAST(sum(CAST(temp_avg AS DECIMAL(18,3))) AS DOUBLE) / count(temp_avg) + 0.5) AS DOUBLE) AS avg_temp, max(temp_max) AS max_temp, min(temp_min) AS min_temp,
           CAST(floor(CAST(sum(CAST(rainfall AS DECIMAL(18,3))) AS DOUBLE) + 0.5) AS DOUBLE) AS total_rain, CAST(floor(CAST(sum(CAST(humidity AS DECIMAL(18,3))) AS DOUBLE) / count(humidity) + 0.5) AS DOUBLE) AS avg_humidity,
           CAST(floor(CAST(sum(CAST(wind_speed AS DECIMAL(18,3))) AS DOUBLE) / count(wind_speed) + 0.5) AS DOUBLE) AS avg_wind
    FROM r GROUP BY side, city_key
),
long AS (
    UNPIVOT s ON avg_temp, max_temp, min_temp, total_rain, avg_humidity, avg_wind INTO NAME metric VALUE v
),
m(metric, label, word) AS (VALUES ('avg_temp', 'Avg Temperature', 'warmer'), ('max_temp', 'Record High', 'hotter'),
    ('min_temp', 'Record Low', 'warmer'), ('total_rain', 'Annual Rainfall', 'wetter'),
    ('avg_humidity', 'Avg Humidity', 'more humid'), ('avg_wind', 'Avg Wind Speed', 'windier')),
pairs AS (
    SELECT m.metric, m.label, m.word, a.city_key AS k1, b.city_key AS k2, a.v AS value1, b.v AS value2
    FROM m JOIN (SELECT * FROM long WHERE side = 1) a ON a.metric = m.metric
           JOIN (SELECT * FROM long WHERE side = 2) b ON b.metric = m.metric
)
SELECT metric, label, value1, value2, value1 - value2 AS difference,
       CASE WHEN value1 - value2 > 0 THEN k1 WHEN value1 - value2 < 0 THEN k2 WHEN value1 - value2 = 0 THEN 'Tied' END AS winner,
       CASE WHEN value1 - value2 <> 0 THEN word END AS word
FROM pairs
