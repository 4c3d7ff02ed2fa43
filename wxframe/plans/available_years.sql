-- Years with data per station, latest first.
WITH y AS (SELECT DISTINCT station_id, CAST(year(obs_date) AS INTEGER) AS year FROM daily_loaded)
SELECT station_id, year, CAST(row_number() OVER (PARTITION BY station_id ORDER BY year DESC) AS INTEGER) AS rank FROM y
