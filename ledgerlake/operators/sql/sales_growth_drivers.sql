WITH s AS (
  SELECT strftime(f.posting_date, '%Y-%m') AS ym, c.customer_group AS g, p.category_code AS k, sum(net_sales_signed) AS net, sum(quantity_signed) AS units
  FROM fact_sales f JOIN dim_product p USING (product_key) JOIN dim_customer c USING (customer_key) GROUP BY ALL),
o AS (
  SELECT d.year_month AS ym, c.customer_group AS g, p.category_code AS k, count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v
  FROM fact_sales_order f JOIN dim_date d ON d.date_key = f.order_date_key JOIN dim_product p USING (product_key)
       JOIN dim_customer c USING (customer_key) GROUP BY ALL),
m AS (
  SELECT ym, g, k, coalesce(net, 0) AS net, coalesce(units, 0) AS units, coalesce(n, 0) AS n, CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END AS size
  FROM s FULL JOIN o USING (ym, g, k)),
py AS (SELECT strftime(strptime(ym || '-01', '%Y-%m-%d') + INTERVAL 1 YEAR, '%Y-%m') AS ym, g, k, net AS net_py, units AS units_py, n AS n_py, size AS size_py FROM m)
SELECT ym AS year_month, g AS customer_group, k AS category_code, coalesce(net, 0) AS net_sales, coalesce(net_py, 0) AS net_sales_py,
       CASE WHEN net_py <> 0 THEN CAST(coalesce(net, 0) - net_py AS DOUBLE) / abs(CAST(net_py AS DOUBLE)) * 100 END AS sales_growth_pct,
       coalesce(units, 0) AS units_sold, coalesce(units_py, 0) AS units_sold_py, coalesce(n, 0) AS order_count, coalesce(n_py, 0) AS order_count_py,
       size AS average_order_value, size_py AS average_order_value_py
FROM m FULL JOIN py USING (ym, g, k)
WHERE ym BETWEEN (SELECT min(ym) FROM s) AND (SELECT max(ym) FROM s)
