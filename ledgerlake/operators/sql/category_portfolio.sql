WITH s AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(net_sales_signed) AS net_sales,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct
  FROM sales_p f JOIN dim_product p USING (product_key) GROUP BY p.category_code),
i AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(positive_inventory_value) AS inventory_value,
         sum(excess_inventory_value_60d) AS excess_inventory_value,
         count(DISTINCT ip.product_key) FILTER (WHERE stockout_risk_flag) AS stockout_risk_sku_count
  FROM inventory_position ip JOIN dim_product p USING (product_key) GROUP BY p.category_code)
SELECT coalesce(s.category_code, i.category_code) AS category_code, coalesce(s.name, i.name) AS category_name,
       coalesce(s.net_sales, 0) AS net_sales, s.gross_margin_pct, coalesce(i.inventory_value, 0) AS inventory_value,
       coalesce(i.excess_inventory_value, 0) AS excess_inventory_value,
       coalesce(i.stockout_risk_sku_count, 0) AS stockout_risk_sku_count
FROM s FULL JOIN i ON i.category_code = s.category_code
