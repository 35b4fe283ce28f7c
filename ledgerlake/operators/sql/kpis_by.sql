WITH s AS (
  SELECT strftime(f.posting_date, '%Y-%m') AS year_month, p.category_code, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs,
         sum(gross_sales_signed) AS gross, sum(discount_signed) AS disc, sum(quantity_signed) AS units,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS inv,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr,
         count(DISTINCT customer_key) FILTER (WHERE net_sales_signed <> 0) AS active
  FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY ALL),
o AS (
  SELECT d.year_month, p.category_code, count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v
  FROM fact_sales_order f JOIN dim_date d ON d.date_key = f.order_date_key JOIN dim_product p USING (product_key) GROUP BY ALL),
j AS (
  SELECT coalesce(s.year_month, o.year_month) AS year_month, coalesce(s.category_code, o.category_code) AS category_code,
         coalesce(net, 0) AS net, coalesce(cogs, 0) AS cogs, coalesce(gross, 0) AS gross, coalesce(disc, 0) AS disc,
         coalesce(units, 0) AS units, coalesce(inv, 0) AS inv, coalesce(cr, 0) AS cr, coalesce(active, 0) AS active,
         coalesce(n, 0) AS n, coalesce(v, 0) AS v
  FROM s FULL JOIN o ON o.year_month = s.year_month AND o.category_code = s.category_code)
SELECT year_month, category_code, net AS net_sales, net - cogs AS gross_profit,
       CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
       CASE WHEN inv <> 0 THEN CAST(-cr AS DOUBLE) / CAST(inv AS DOUBLE) * 100 END AS return_rate_pct,
       units AS units_sold, active AS active_customers, n AS order_count,
       CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END AS average_order_value
FROM j
