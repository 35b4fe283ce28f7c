SELECT 'dw_calendar.rows' AS check_name, count(*) = date_diff('day', min(full_date), max(full_date)) + 1 AS passed,
       CAST(abs(count(*) - (date_diff('day', min(full_date), max(full_date)) + 1)) AS DOUBLE) AS measured FROM dim_date
UNION ALL
SELECT 'dw_calendar.unique', count(*) = count(DISTINCT full_date), CAST(count(*) - count(DISTINCT full_date) AS DOUBLE) FROM dim_date
