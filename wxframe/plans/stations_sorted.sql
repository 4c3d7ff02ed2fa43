-- All stations by name with a 1-based position.
SELECT CAST(row_number() OVER (ORDER BY station_name COLLATE "C") AS INTEGER) AS position, station_id, station_name, display_name, state,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(elevation_m AS DOUBLE) AS elevation_m,
       start_date, end_date, CAST(coverage_pct AS DOUBLE) AS coverage_pct
FROM station_registry
