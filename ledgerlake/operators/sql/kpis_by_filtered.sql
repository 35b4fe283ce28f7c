WITH s AS (
  SELECT p.category_code, f.* FROM fact_sales f JOIN dim_product p USING (product_key) JOIN dim_customer c USING (customer_key)
  WHERE c.customer_group = 'Key Account'),
k AS (
  SELECT category_code, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs, sum(gross_sales_signed) AS gross,
         sum(discount_signed) AS disc, sum(quantity_signed) AS units,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS inv,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr,
         count(DISTINCT customer_key) FILTER (WHERE net_sales_signed <> 0) AS active
  FROM s WHERE posting_date BETWEEN DATE '2026-01-15' AND DATE '2026-06-14' GROUP BY ALL),
py AS (SELECT category_code, sum(net_sales_signed) AS py FROM s WHERE posting_date BETWEEN DATE '2025-01-15' AND DATE '2025-06-14' GROUP BY ALL),
w AS (SELECT category_code, sum(cogs_signed) AS year_cogs FROM s, snap WHERE posting_date BETWEEN snap.s - 364 AND snap.s GROUP BY ALL),
o AS (
  SELECT p.category_code, count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v
  FROM fact_sales_order f JOIN dim_product p USING (product_key) JOIN dim_customer c USING (customer_key)
  WHERE c.customer_group = 'Key Account' AND order_date_key BETWEEN 20260115 AND 20260614 GROUP BY ALL),
i AS (SELECT p.category_code, sum(positive_inventory_value) AS stock FROM inventory_position JOIN dim_product p USING (product_key) GROUP BY ALL),
j AS (
  SELECT category_code, coalesce(net, 0) AS net, coalesce(cogs, 0) AS cogs, coalesce(gross, 0) AS gross, coalesce(disc, 0) AS disc,
         coalesce(units, 0) AS units, coalesce(inv, 0) AS inv, coalesce(cr, 0) AS cr, coalesce(active, 0) AS active,
         coalesce(py, 0) AS py, coalesce(year_cogs, 0) AS year_cogs, coalesce(n, 0) AS n, coalesce(v, 0) AS v, coalesce(stock, 0) AS stock
  FROM (SELECT DISTINCT category_code FROM dim_product) LEFT JOIN k USING (category_code) LEFT JOIN py USING (category_code)
       LEFT JOIN w USING (category_code) LEFT JOIN o USING (category_code) LEFT JOIN i USING (category_code))
SELECT category_code, net AS net_sales, net - cogs AS gross_profit,
       CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
       CASE WHEN inv <> 0 THEN CAST(-cr AS DOUBLE) / CAST(inv AS DOUBLE) * 100 END AS return_rate_pct,
       units AS units_sold, active AS active_customers, n AS order_count, CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END AS average_order_value,
       gross AS gross_sales, cogs, inv AS invoice_sales, cr AS credit_memo_sales, v AS ordered_net_value, py AS net_sales_py,
       CASE WHEN py <> 0 THEN CAST(net - py AS DOUBLE) / abs(CAST(py AS DOUBLE)) * 100 END AS sales_growth_pct,
       stock AS inventory_value, CASE WHEN stock <> 0 THEN CAST(year_cogs AS DOUBLE) / CAST(stock AS DOUBLE) END AS inventory_turnover
FROM j
