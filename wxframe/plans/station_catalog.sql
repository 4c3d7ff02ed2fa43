-- Station catalogue from the file names of obs_raw (as_of_month 10, min_months 60, min_coverage 80).
WITH files AS (
    SELECT DISTINCT file_path FROM obs_raw
),
months AS (
    SELECT DISTINCT
        regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS station,
        regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS full_path,
        CAST(try_strptime(regexp_extract(file_path, '-([0-9]{6})\.csv$', 1), '%Y%m') AS DATE) AS month
    FROM files
    WHERE regexp_matches(file_path, '-[0-9]{6}\.csv$')
),
per_month AS (
    SELECT station, month, min(full_path) AS full_path,
           year(month) * 12 + month(month) - 1 AS m
    FROM months WHERE month IS NOT NULL
    GROUP BY station, month
),
gaps AS (
    SELECT *, m - lag(m) OVER (PARTITION BY station ORDER BY m) - 1 AS gap FROM per_month
),
agg AS (
    SELECT station, min(full_path) AS full_path, min(month) AS first_m, max(month) AS last_m,
           CAST(count(*) AS INTEGER) AS months_available,
           CAST(coalesce(max(gap), 0) AS INTEGER) AS largest_gap
    FROM gaps GROUP BY station
),
assessed AS (
    SELECT *,
        CAST((year(last_m) * 12 + month(last_m)) - (year(first_m) * 12 + month(first_m)) + 1 AS INTEGER) AS total_months
    FROM agg
)
SELECT station, full_path,
       strftime(first_m, '%Y-%m') AS start_month,
       strftime(last_m, '%Y-%m') AS end_month,
       total_months, months_available,
       100.0 * months_available / total_months AS coverage,
       CAST(total_months - months_available AS INTEGER) AS missing_months,
       largest_gap,
       CASE WHEN month(last_m) <> 10 THEN 'Station Stopped'
            WHEN months_available < 60 THEN 'Not enough data'
            WHEN 100.0 * months_available / total_months < 80 THEN 'Coverage'
            ELSE 'No' END AS issue
FROM assessed
