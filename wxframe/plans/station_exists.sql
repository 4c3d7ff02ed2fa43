-- Existence of the requested ids 1, 2, 0 and 999999999999.
WITH wanted(station_id) AS (SELECT DISTINCT CAST(x AS BIGINT) FROM (VALUES (1), (2), (0), (999999999999)) t(x))
SELECT w.station_id, EXISTS (SELECT 1 FROM station_registry r WHERE r.station_id = w.station_id) AS "exists" FROM wanted w
