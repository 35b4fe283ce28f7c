WITH c AS (SELECT year(posting_date) * 100 + month(posting_date) AS k, strftime(posting_date, '%Y-%m') AS year_month,
                  sum(net_sales_signed) AS net_sales, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit
           FROM sales_p GROUP BY ALL),
p AS (SELECT year(posting_date) * 100 + month(posting_date) + 100 AS k, sum(net_sales_signed) AS py FROM sales_py GROUP BY ALL)
SELECT year_month, net_sales, gross_profit,
       CASE WHEN coalesce(py, 0) <> 0 THEN CAST(net_sales - py AS DOUBLE) / abs(CAST(py AS DOUBLE)) * 100 END AS sales_growth_pct
FROM c LEFT JOIN p USING (k)
