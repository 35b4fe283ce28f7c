WITH m AS (SELECT max(posting_date) AS m FROM fact_sales),
g AS (
  SELECT coalesce(sum(net_sales_signed) FILTER (WHERE posting_date > m.m - INTERVAL 1 YEAR AND posting_date <= m.m), 0) AS a,
         coalesce(sum(net_sales_signed) FILTER (WHERE posting_date > m.m - INTERVAL 2 YEAR AND posting_date <= m.m - INTERVAL 1 YEAR), 0) AS b
  FROM fact_sales, m),
o AS (SELECT count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v FROM fact_sales_order),
i AS (
  SELECT sum(positive_inventory_value) AS inv, sum(on_hand_quantity) AS oh, sum(trailing_90d_invoice_units) AS u,
         coalesce(sum(positive_inventory_value) FILTER (WHERE slow_moving_flag), 0) AS slow,
         sum(excess_inventory_value_60d) AS excess,
         count(DISTINCT product_key) FILTER (WHERE stockout_risk_flag) AS sku
  FROM inventory_position)
SELECT kpi_id, CAST(v AS DOUBLE) AS numeric_value,
       CASE WHEN kpi_id = 'sales_growth_pct' THEN 'latest_12_months_vs_previous_12_months'
            WHEN kpi_id IN ('order_count', 'average_order_value') THEN 'all_loaded_orders'
            WHEN kpi_id = 'inventory_value' THEN 'latest_inventory_snapshot'
            WHEN kpi_id = 'inventory_turnover' THEN 'trailing_365d_cogs_over_current_positive_inventory_value'
            WHEN kpi_id = 'stock_coverage_days' THEN 'current_on_hand_over_trailing_90d_average_daily_invoice_units'
            WHEN kpi_id = 'slow_moving_inventory_value' THEN 'no_positive_invoice_units_in_trailing_90_days'
            WHEN kpi_id = 'excess_inventory_value' THEN 'inventory_above_60_days_of_trailing_90d_average_demand'
            WHEN kpi_id = 'stockout_risk_sku_count' THEN 'distinct_products_with_open_demand_above_available_quantity'
            ELSE 'all_loaded_sales' END AS reference_scope
FROM (
  SELECT 'net_sales' AS kpi_id, CAST(s.net_sales AS DOUBLE) AS v FROM sales_parts s
  UNION ALL SELECT 'sales_growth_pct', CASE WHEN b <> 0 THEN CAST(a - b AS DOUBLE) / abs(CAST(b AS DOUBLE)) * 100 END FROM g
  UNION ALL SELECT 'gross_profit', CAST(net_sales - cogs AS DOUBLE) FROM sales_parts
  UNION ALL SELECT 'gross_margin_pct', CASE WHEN net_sales <> 0 THEN CAST(net_sales - cogs AS DOUBLE) / CAST(net_sales AS DOUBLE) * 100 END FROM sales_parts
  UNION ALL SELECT 'order_count', n FROM o
  UNION ALL SELECT 'average_order_value', CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END FROM o
  UNION ALL SELECT 'active_customers', customers FROM sales_parts
  UNION ALL SELECT 'units_sold', units_sold FROM sales_parts
  UNION ALL SELECT 'discount_value', discount_value FROM sales_parts
  UNION ALL SELECT 'discount_rate_pct', CASE WHEN gross_sales <> 0 THEN CAST(discount_value AS DOUBLE) / CAST(gross_sales AS DOUBLE) * 100 END FROM sales_parts
  UNION ALL SELECT 'return_value', -credit_sales FROM sales_parts
  UNION ALL SELECT 'return_rate_pct', CASE WHEN invoice_sales <> 0 THEN CAST(-credit_sales AS DOUBLE) / CAST(invoice_sales AS DOUBLE) * 100 END FROM sales_parts
  UNION ALL SELECT 'inventory_value', inv FROM i
  UNION ALL SELECT 'inventory_turnover', CASE WHEN inv <> 0 THEN CAST((SELECT cogs FROM cogs_window) AS DOUBLE) / CAST(inv AS DOUBLE) END FROM i
  UNION ALL SELECT 'stock_coverage_days', CASE WHEN u <> 0 THEN CAST(oh AS DOUBLE) / (CAST(u AS DOUBLE) / 90) ELSE 0 END FROM i
  UNION ALL SELECT 'slow_moving_inventory_value', slow FROM i
  UNION ALL SELECT 'excess_inventory_value', excess FROM i
  UNION ALL SELECT 'stockout_risk_sku_count', sku FROM i)
