WITH a AS (
  SELECT c.customer_id, c.customer_name, sum(net_sales_signed) AS net_sales, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
         CASE WHEN sum(gross_sales_signed) <> 0 THEN CAST(sum(discount_signed) AS DOUBLE) / CAST(sum(gross_sales_signed) AS DOUBLE) * 100 END AS discount_rate_pct,
         CASE WHEN coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) <> 0
              THEN CAST(-coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS DOUBLE)
                   / CAST(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice') AS DOUBLE) * 100 END AS return_rate_pct
  FROM sales_p f JOIN dim_customer c USING (customer_key) GROUP BY ALL),
o AS (
  SELECT sum(net_sales_signed) AS t,
         CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 AS m,
         CAST(sum(discount_signed) AS DOUBLE) / CAST(sum(gross_sales_signed) AS DOUBLE) * 100 AS dr,
         CAST(-sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo') AS DOUBLE)
           / CAST(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice') AS DOUBLE) * 100 AS rr
  FROM sales_p),
f AS (
  SELECT a.*, CAST(coalesce(a.gross_margin_pct < o.m - 5, false) AS INTEGER) + CAST(coalesce(a.discount_rate_pct > o.dr + 2, false) AS INTEGER)
              + CAST(coalesce(a.return_rate_pct > o.rr + 2, false) AS INTEGER) AS exception_count,
         coalesce(a.net_sales >= abs(o.t) * 0.005, false) AS material
  FROM a, o)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, net_sales, gross_profit, gross_margin_pct, discount_rate_pct, return_rate_pct, exception_count
FROM f WHERE material AND exception_count >= 1 ORDER BY rank LIMIT 12
