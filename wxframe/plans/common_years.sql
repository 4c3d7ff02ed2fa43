-- Years with data for both cities of every pair of registered cities.
WITH cities AS (
    SELECT city_key, station_id FROM city_map
    WHERE station_id IS NOT NULL AND station_id IN (SELECT station_id FROM station_registry)
),
sy AS (SELECT DISTINCT station_id, CAST(year(obs_date) AS INTEGER) AS year FROM daily_loaded),
cy AS (SELECT c.city_key, sy.year FROM cities c JOIN sy ON c.station_id = sy.station_id),
pairs AS (
    SELECT a.city_key AS city1_key, b.city_key AS city2_key, a.year
    FROM cy a JOIN cy b ON a.year = b.year AND a.city_key COLLATE "C" < b.city_key COLLATE "C"
)
SELECT city1_key, city2_key, year, year = max(year) OVER (PARTITION BY city1_key, city2_key) AS is_default FROM pairs
