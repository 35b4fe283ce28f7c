WITH lab AS (SELECT customer_key, customer_id, customer_group FROM dim_customer),
s AS (
  SELECT CASE WHEN grouping(customer_group) = 1 THEN 'total' WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         customer_group, customer_id, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs, sum(gross_sales_signed) AS gross,
         sum(discount_signed) AS disc, coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS inv,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr
  FROM sales_p JOIN lab USING (customer_key) GROUP BY ROLLUP (customer_group, customer_id)),
o AS (
  SELECT CASE WHEN grouping(customer_group) = 1 THEN 'total' WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         customer_group, customer_id, count(*) AS n
  FROM orders_p JOIN lab USING (customer_key) GROUP BY ROLLUP (customer_group, customer_id)),
py AS (
  SELECT CASE WHEN grouping(customer_group) = 1 THEN 'total' WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         customer_group, customer_id, sum(net_sales_signed) AS py
  FROM sales_py JOIN lab USING (customer_key) GROUP BY ROLLUP (customer_group, customer_id)),
k AS (SELECT level, customer_group, customer_id FROM s UNION SELECT level, customer_group, customer_id FROM o),
j AS (
  SELECT k.*, coalesce(s.net, 0) AS net, coalesce(s.cogs, 0) AS cogs, coalesce(s.gross, 0) AS gross, coalesce(s.disc, 0) AS disc,
         coalesce(s.inv, 0) AS inv, coalesce(s.cr, 0) AS cr, coalesce(py.py, 0) AS py
  FROM k LEFT JOIN s ON s.level = k.level AND s.customer_group IS NOT DISTINCT FROM k.customer_group AND s.customer_id IS NOT DISTINCT FROM k.customer_id
  LEFT JOIN py ON py.level = k.level AND py.customer_group IS NOT DISTINCT FROM k.customer_group AND py.customer_id IS NOT DISTINCT FROM k.customer_id)
SELECT level, customer_group, customer_id, net AS net_sales,
       CASE WHEN py <> 0 THEN CAST(net - py AS DOUBLE) / abs(CAST(py AS DOUBLE)) * 100 END AS sales_growth_pct,
       net - cogs AS gross_profit, CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
       CASE WHEN inv <> 0 THEN CAST(-cr AS DOUBLE) / CAST(inv AS DOUBLE) * 100 END AS return_rate_pct
FROM j
