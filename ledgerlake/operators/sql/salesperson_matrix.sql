WITH lab AS (SELECT customer_key, customer_id, customer_group FROM dim_customer),
sp AS (SELECT salesperson_key, salesperson_id FROM dim_salesperson),
s AS (
  SELECT CASE WHEN grouping(salesperson_id) = 1 THEN 'total' WHEN grouping(customer_group) = 1 THEN 'salesperson_id'
              WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         salesperson_id, customer_group, customer_id, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs,
         sum(quantity_signed) AS units
  FROM sales_p JOIN lab USING (customer_key) JOIN sp USING (salesperson_key)
  GROUP BY ROLLUP (salesperson_id, customer_group, customer_id)),
o AS (
  SELECT CASE WHEN grouping(salesperson_id) = 1 THEN 'total' WHEN grouping(customer_group) = 1 THEN 'salesperson_id'
              WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         salesperson_id, customer_group, customer_id, count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v
  FROM orders_p JOIN lab USING (customer_key) JOIN sp USING (salesperson_key)
  GROUP BY ROLLUP (salesperson_id, customer_group, customer_id)),
py AS (
  SELECT CASE WHEN grouping(salesperson_id) = 1 THEN 'total' WHEN grouping(customer_group) = 1 THEN 'salesperson_id'
              WHEN grouping(customer_id) = 1 THEN 'customer_group' ELSE 'customer_id' END AS level,
         salesperson_id, customer_group, customer_id, sum(net_sales_signed) AS py
  FROM sales_py JOIN lab USING (customer_key) JOIN sp USING (salesperson_key)
  GROUP BY ROLLUP (salesperson_id, customer_group, customer_id)),
k AS (SELECT level, salesperson_id, customer_group, customer_id FROM s UNION SELECT level, salesperson_id, customer_group, customer_id FROM o),
j AS (
  SELECT k.*, coalesce(s.net, 0) AS net, coalesce(s.cogs, 0) AS cogs, coalesce(s.units, 0) AS units,
         coalesce(o.n, 0) AS n, coalesce(o.v, 0) AS v, coalesce(py.py, 0) AS py
  FROM k
  LEFT JOIN s ON s.level = k.level AND s.salesperson_id IS NOT DISTINCT FROM k.salesperson_id
       AND s.customer_group IS NOT DISTINCT FROM k.customer_group AND s.customer_id IS NOT DISTINCT FROM k.customer_id
  LEFT JOIN o ON o.level = k.level AND o.salesperson_id IS NOT DISTINCT FROM k.salesperson_id
       AND o.customer_group IS NOT DISTINCT FROM k.customer_group AND o.customer_id IS NOT DISTINCT FROM k.customer_id
  LEFT JOIN py ON py.level = k.level AND py.salesperson_id IS NOT DISTINCT FROM k.salesperson_id
       AND py.customer_group IS NOT DISTINCT FROM k.customer_group AND py.customer_id IS NOT DISTINCT FROM k.customer_id)
SELECT level, salesperson_id, customer_group, customer_id, net AS net_sales,
       CASE WHEN py <> 0 THEN CAST(net - py AS DOUBLE) / abs(CAST(py AS DOUBLE)) * 100 END AS sales_growth_pct,
       units AS units_sold, n AS order_count, CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END AS average_order_value,
       CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct
FROM j
