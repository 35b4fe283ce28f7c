WITH s AS (
  SELECT date_trunc('month', posting_date) AS month_start, sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs,
         sum(gross_sales_signed) AS gross, sum(quantity_signed) AS units, sum(discount_signed) AS disc,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS inv,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr,
         count(DISTINCT customer_key) FILTER (WHERE net_sales_signed <> 0) AS active
  FROM fact_sales GROUP BY ALL),
o AS (
  SELECT date_trunc('month', d.full_date) AS month_start, count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v
  FROM fact_sales_order f JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY ALL)
SELECT CAST(s.month_start AS DATE) AS month_start, strftime(s.month_start, '%Y-%m') AS year_month, net AS net_sales,
       net - cogs AS gross_profit,
       CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
       units AS units_sold, disc AS discount_value,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
       -cr AS return_value, CASE WHEN inv <> 0 THEN CAST(-cr AS DOUBLE) / CAST(inv AS DOUBLE) * 100 END AS return_rate_pct,
       active AS active_customers, coalesce(o.n, 0) AS order_count,
       CASE WHEN coalesce(o.n, 0) > 0 THEN CAST(o.v AS DOUBLE) / o.n END AS average_order_value
FROM s LEFT JOIN o ON o.month_start = s.month_start
