WITH s AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(net_sales_signed) AS net_sales,
         sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
         CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct
  FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY p.category_code),
i AS (
  SELECT p.category_code, max(p.category_name) AS name, sum(positive_inventory_value) AS inventory_value,
         coalesce(sum(positive_inventory_value) FILTER (WHERE slow_moving_flag), 0) AS slow_moving_inventory_value,
         sum(excess_inventory_value_60d) AS excess_inventory_value,
         count(DISTINCT ip.product_key) FILTER (WHERE stockout_risk_flag) AS stockout_risk_sku_count
  FROM inventory_position ip JOIN dim_product p USING (product_key) GROUP BY p.category_code),
c AS (
  SELECT coalesce(s.category_code, i.category_code) AS category_code, coalesce(s.name, i.name) AS category_name,
         coalesce(s.net_sales, 0) AS net_sales, coalesce(s.gross_profit, 0) AS gross_profit, s.gross_margin_pct,
         coalesce(i.inventory_value, 0) AS inventory_value, coalesce(i.slow_moving_inventory_value, 0) AS slow_moving_inventory_value,
         coalesce(i.excess_inventory_value, 0) AS excess_inventory_value, coalesce(i.stockout_risk_sku_count, 0) AS stockout_risk_sku_count
  FROM s FULL JOIN i ON i.category_code = s.category_code),
t AS (
  SELECT (SELECT net_sales FROM sales_parts) AS tn,
         (SELECT CAST(net_sales - cogs AS DOUBLE) / CAST(net_sales AS DOUBLE) * 100 FROM sales_parts) AS om,
         (SELECT sum(positive_inventory_value) FROM inventory_position) AS ti),
f AS (
  SELECT c.*, coalesce(c.gross_margin_pct < t.om - 5, false) AS low_margin_flag,
         coalesce(c.inventory_value > 0 AND CAST(c.excess_inventory_value AS DOUBLE) / CAST(c.inventory_value AS DOUBLE) >= 0.25, false) AS excess_inventory_flag,
         c.stockout_risk_sku_count > 0 AS availability_risk_flag,
         abs(c.net_sales) >= abs(t.tn) * 0.02 OR abs(c.inventory_value) >= abs(t.ti) * 0.02 AS material_flag
  FROM c, t)
SELECT *, CAST(low_margin_flag AS INTEGER) + CAST(excess_inventory_flag AS INTEGER) + CAST(availability_risk_flag AS INTEGER) AS attention_signal_count
FROM f WHERE material_flag AND (low_margin_flag OR excess_inventory_flag OR availability_risk_flag)
