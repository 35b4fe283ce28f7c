WITH s AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(net_sales_signed) AS net_sales,
         sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
         CASE WHEN sum(gross_sales_signed) <> 0 THEN CAST(sum(discount_signed) AS DOUBLE) / CAST(sum(gross_sales_signed) AS DOUBLE) * 100 END AS discount_rate_pct,
         CASE WHEN coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) <> 0
              THEN CAST(-coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS DOUBLE)
                   / CAST(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice') AS DOUBLE) * 100 END AS return_rate_pct
  FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY p.category_code),
i AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(positive_inventory_value) AS inventory_value,
         coalesce(sum(positive_inventory_value) FILTER (WHERE slow_moving_flag), 0) AS slow_moving_inventory_value,
         sum(excess_inventory_value_60d) AS excess_inventory_value,
         count(DISTINCT ip.product_key) FILTER (WHERE stockout_risk_flag) AS stockout_risk_sku_count
  FROM inventory_position ip JOIN dim_product p USING (product_key) GROUP BY p.category_code)
SELECT coalesce(s.category_code, i.category_code) AS category_code, coalesce(s.name, i.name) AS category_name,
       coalesce(s.net_sales, 0) AS net_sales, coalesce(s.gross_profit, 0) AS gross_profit, s.gross_margin_pct,
       s.discount_rate_pct, s.return_rate_pct, coalesce(i.inventory_value, 0) AS inventory_value,
       coalesce(i.slow_moving_inventory_value, 0) AS slow_moving_inventory_value,
       coalesce(i.excess_inventory_value, 0) AS excess_inventory_value,
       coalesce(i.stockout_risk_sku_count, 0) AS stockout_risk_sku_count,
       CASE WHEN coalesce(i.inventory_value, 0) <> 0 THEN CAST(i.excess_inventory_value AS DOUBLE) / CAST(i.inventory_value AS DOUBLE) END AS excess_inventory_share
FROM s FULL JOIN i ON i.category_code = s.category_code
