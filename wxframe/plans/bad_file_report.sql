-- Files of obs_raw with at least one non-footer line whose date is not a real dd/mm/yyyy date.
WITH lines AS (
    SELECT file_path, line_no,
           (obs_date IS NULL
            OR NOT regexp_matches(obs_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
            OR try_strptime(obs_date, '%d/%m/%Y') IS NULL) AS bad
    FROM obs_raw
    WHERE trim(station_name) <> 'Totals:'
)
SELECT file_path,
       regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS station,
       CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS bad_lines,
       CAST(min(CASE WHEN bad THEN line_no END) AS INTEGER) AS first_bad_line,
       CAST(count(*) AS BIGINT) AS total_lines
FROM lines
GROUP BY file_path
HAVING sum(CASE WHEN bad THEN 1 ELSE 0 END) > 0
