WITH l AS (SELECT max(posting_date) AS l FROM fact_sales),
e AS (SELECT CAST(date_trunc('month', l + 1) AS DATE) - 1 AS period_end FROM l)
SELECT CAST(date_trunc('month', period_end) - INTERVAL 11 MONTH AS DATE) AS period_start, period_end, 12 AS months FROM e
