WITH m AS (SELECT strftime(posting_date, '%Y-%m') AS ym, year(posting_date) * 100 + month(posting_date) AS k,
                  sum(net_sales_signed) AS net FROM fact_sales GROUP BY ALL)
SELECT a.ym AS year_month, a.net AS net_sales, coalesce(b.net, 0) AS net_sales_py,
       CASE WHEN coalesce(b.net, 0) <> 0 THEN CAST(a.net - b.net AS DOUBLE) / abs(CAST(b.net AS DOUBLE)) * 100 END AS sales_growth_pct
FROM m a LEFT JOIN m b ON b.k = a.k - 100
