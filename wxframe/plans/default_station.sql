-- Opening station: id 1 if present, else the smallest id.
SELECT CASE WHEN bool_or(station_id = 1) THEN CAST(1 AS BIGINT) ELSE min(station_id) END AS station_id,
       min(station_id) AS first_station_id
FROM station_registry HAVING count(*) > 0
