WITH d AS (
  SELECT 'customer' AS entity_type, c.customer_id AS entity_key, c.customer_name AS entity_label, c.customer_group AS entity_group, f.*
  FROM fact_sales f JOIN dim_customer c USING (customer_key)
  UNION ALL
  SELECT 'product', p.product_id, p.product_name, p.category_name, f.*
  FROM fact_sales f JOIN dim_product p USING (product_key)),
a AS (
  SELECT entity_type, entity_key, entity_label, entity_group, sum(net_sales_signed) AS net_sales,
         sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
         sum(discount_signed) AS discount_value,
         CASE WHEN sum(gross_sales_signed) <> 0 THEN CAST(sum(discount_signed) AS DOUBLE) / CAST(sum(gross_sales_signed) AS DOUBLE) * 100 END AS discount_rate_pct,
         -coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS return_value,
         CASE WHEN coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) <> 0
              THEN CAST(-coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS DOUBLE)
                   / CAST(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice') AS DOUBLE) * 100 END AS return_rate_pct
  FROM d GROUP BY entity_type, entity_key, entity_label, entity_group),
o AS (
  SELECT net_sales AS t, CAST(net_sales - cogs AS DOUBLE) / CAST(net_sales AS DOUBLE) * 100 AS m,
         CAST(discount_value AS DOUBLE) / CAST(gross_sales AS DOUBLE) * 100 AS dr,
         CAST(-credit_sales AS DOUBLE) / CAST(invoice_sales AS DOUBLE) * 100 AS rr
  FROM sales_parts),
f AS (
  SELECT a.*, coalesce(a.gross_margin_pct < o.m - 5, false) AS low_margin_flag,
         coalesce(a.discount_rate_pct > o.dr + 2, false) AS high_discount_flag,
         coalesce(a.return_rate_pct > o.rr + 2, false) AS high_return_flag,
         coalesce(a.net_sales >= abs(o.t) * 0.005, false) AS material_sales_flag
  FROM a, o)
SELECT *, CAST(low_margin_flag AS INTEGER) + CAST(high_discount_flag AS INTEGER) + CAST(high_return_flag AS INTEGER) AS exception_count
FROM f WHERE material_sales_flag AND (low_margin_flag OR high_discount_flag OR high_return_flag)
