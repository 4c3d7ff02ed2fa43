-- Checks of every station file in obs_raw: missing days, unreadable values and monthly totals.
WITH lines AS (SELECT DISTINCT * FROM obs_raw),
files AS (
    SELECT DISTINCT file_path, CAST(try_strptime(regexp_extract(file_path, '-([0-9]{6})\.csv$', 1), '%Y%m') AS DATE) AS first_day FROM lines
),
readings AS (
    SELECT file_path, trim(station_name) = 'Totals:' AS footer, measure, trim(reading) AS reading,
           CASE WHEN regexp_matches(trim(reading), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(reading) AS DOUBLE) END AS number
    FROM lines UNPIVOT (reading FOR measure IN (
        evapotranspiration_mm, rain_mm, max_temp_c, min_temp_c, max_humidity_pct, min_humidity_pct, wind_speed_ms))
),
figures AS (
    SELECT file_path,
           count(*) FILTER (WHERE NOT footer AND reading <> '' AND number IS NULL) AS unreadable_values,
           max(number) FILTER (WHERE footer AND measure = 'rain_mm') AS rain_total,
           sum(greatest(number, 0)) FILTER (WHERE NOT footer AND measure = 'rain_mm' AND number IS NOT NULL) AS rain_sum,
           max(number) FILTER (WHERE footer AND measure = 'evapotranspiration_mm') AS evapotranspiration_total,
           sum(number) FILTER (WHERE NOT footer AND measure = 'evapotranspiration_mm') AS evapotranspiration_sum
    FROM readings GROUP BY file_path
),
month_days AS (
    SELECT file_path, strftime(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)), '%d/%m/%Y') AS obs_date
    FROM files WHERE first_day IS NOT NULL
),
missing AS (
    SELECT file_path, count(*) AS missing_days FROM month_days d
    WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.file_path = d.file_path AND l.obs_date = d.obs_date AND trim(l.station_name) <> 'Totals:')
    GROUP BY file_path
)
SELECT f.file_path, strftime(first_day, '%Y-%m') AS month,
       CAST(CASE WHEN first_day IS NOT NULL THEN coalesce(missing_days, 0) END AS INTEGER) AS missing_days,
       CAST(coalesce(unreadable_values, 0) AS BIGINT) AS unreadable_values,
       rain_total, rain_sum, rain_total - rain_sum AS rain_gap,
       evapotranspiration_total, evapotranspiration_sum, evapotranspiration_total - evapotranspiration_sum AS evapotranspiration_gap
FROM files f LEFT JOIN figures USING (file_path) LEFT JOIN missing USING (file_path)
