-- Supported cities by key.
SELECT CAST(row_number() OVER (ORDER BY city_key COLLATE "C") AS INTEGER) AS position, city_key, name, station_id
FROM city_map WHERE station_id IS NOT NULL
