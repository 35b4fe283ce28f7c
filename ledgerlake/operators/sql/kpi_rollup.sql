WITH r AS (SELECT f.*, p.category_code, p.product_id FROM fact_sales f JOIN dim_product p USING (product_key)),
g AS (
  SELECT CASE WHEN grouping(category_code) = 1 THEN 'total' WHEN grouping(product_id) = 1 THEN 'category' ELSE 'product' END AS level,
         category_code, product_id, sum(net_sales_signed) AS net_sales, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
         sum(quantity_signed) AS units_sold, count(DISTINCT customer_key) FILTER (WHERE net_sales_signed <> 0) AS active_customers
  FROM r GROUP BY ROLLUP (category_code, product_id))
SELECT * FROM g
