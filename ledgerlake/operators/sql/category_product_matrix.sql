WITH lab AS (SELECT product_key, category_code, product_id FROM dim_product),
s AS (
  SELECT CASE WHEN grouping(category_code) = 1 THEN 'total' WHEN grouping(product_id) = 1 THEN 'category_code' ELSE 'product_id' END AS level,
         category_code, product_id, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs, sum(gross_sales_signed) AS gross,
         sum(discount_signed) AS disc, coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS inv,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr
  FROM sales_p JOIN lab USING (product_key) GROUP BY ROLLUP (category_code, product_id)),
o AS (
  SELECT CASE WHEN grouping(category_code) = 1 THEN 'total' WHEN grouping(product_id) = 1 THEN 'category_code' ELSE 'product_id' END AS level,
         category_code, product_id, count(*) AS n
  FROM orders_p JOIN lab USING (product_key) GROUP BY ROLLUP (category_code, product_id)),
k AS (SELECT level, category_code, product_id FROM s UNION SELECT level, category_code, product_id FROM o),
j AS (
  SELECT k.*, coalesce(s.net, 0) AS net, coalesce(s.cogs, 0) AS cogs, coalesce(s.gross, 0) AS gross, coalesce(s.disc, 0) AS disc,
         coalesce(s.inv, 0) AS inv, coalesce(s.cr, 0) AS cr
  FROM k LEFT JOIN s ON s.level = k.level AND s.category_code IS NOT DISTINCT FROM k.category_code AND s.product_id IS NOT DISTINCT FROM k.product_id)
SELECT level, category_code, product_id, net AS net_sales, net - cogs AS gross_profit,
       CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
       CASE WHEN inv <> 0 THEN CAST(-cr AS DOUBLE) / CAST(inv AS DOUBLE) * 100 END AS return_rate_pct
FROM j
