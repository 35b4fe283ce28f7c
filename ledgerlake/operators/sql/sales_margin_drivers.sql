WITH rows AS (
  SELECT f.*, c.customer_id, c.customer_name, c.customer_group, p.product_id, p.product_name, p.category_code, p.category_name
  FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)),
ent AS (
  SELECT 'customer' AS entity_type, customer_id AS entity_key, customer_name AS entity_label, customer_group AS entity_group, * EXCLUDE (customer_id, customer_name, customer_group) FROM rows
  UNION ALL
  SELECT 'product', product_id, product_name, category_name, * EXCLUDE (customer_id, customer_name, customer_group) FROM rows
  UNION ALL
  SELECT 'category', category_code, category_name, category_name, * EXCLUDE (customer_id, customer_name, customer_group) FROM rows),
agg AS (
  SELECT entity_type, entity_key, entity_label, entity_group,
         sum(net_sales_signed) AS net_sales, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
         sum(quantity_signed) AS units_sold, sum(discount_signed) AS discount_value,
         CASE WHEN sum(gross_sales_signed) <> 0 THEN CAST(sum(discount_signed) AS DOUBLE) / CAST(sum(gross_sales_signed) AS DOUBLE) * 100 END AS discount_rate_pct,
         -coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS return_value,
         CASE WHEN coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) <> 0
              THEN CAST(-coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS DOUBLE)
                   / CAST(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice') AS DOUBLE) * 100 END AS return_rate_pct
  FROM ent GROUP BY entity_type, entity_key, entity_label, entity_group)
SELECT *, dense_rank() OVER (PARTITION BY entity_type ORDER BY net_sales DESC NULLS LAST) AS net_sales_rank,
       dense_rank() OVER (PARTITION BY entity_type ORDER BY gross_profit DESC NULLS LAST) AS gross_profit_rank,
       dense_rank() OVER (PARTITION BY entity_type ORDER BY discount_rate_pct DESC NULLS LAST) AS discount_rate_rank,
       dense_rank() OVER (PARTITION BY entity_type ORDER BY return_rate_pct DESC NULLS LAST) AS return_rate_rank
FROM agg
