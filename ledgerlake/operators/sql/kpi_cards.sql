WITH s AS (
  SELECT sum(net_sales_signed) AS net, sum(cogs_signed) AS cogs, sum(gross_sales_signed) AS gross, sum(quantity_signed) AS units,
         sum(discount_signed) AS disc, coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'invoice'), 0) AS invoiced,
         coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS cr,
         count(DISTINCT customer_key) FILTER (WHERE net_sales_signed <> 0) AS active
  FROM sales_p),
py AS (SELECT coalesce(sum(net_sales_signed), 0) AS py FROM sales_py),
o AS (SELECT count(DISTINCT sales_order_id) AS n, sum(net_order_amount) AS v FROM orders_p),
i AS (
  SELECT sum(positive_inventory_value) AS inv, sum(on_hand_quantity) AS oh, sum(trailing_90d_invoice_units) AS u,
         coalesce(sum(positive_inventory_value) FILTER (WHERE slow_moving_flag), 0) AS slow,
         sum(excess_inventory_value_60d) AS excess, count(DISTINCT product_key) FILTER (WHERE stockout_risk_flag) AS sku
  FROM inventory_position),
v AS (
  SELECT CAST(net AS DOUBLE) AS net_sales,
         CASE WHEN py <> 0 THEN CAST(net - py AS DOUBLE) / abs(CAST(py AS DOUBLE)) * 100 END AS sales_growth_pct,
         CAST(units AS DOUBLE) AS units_sold, CAST(n AS DOUBLE) AS order_count,
         CASE WHEN n > 0 THEN CAST(v AS DOUBLE) / n END AS average_order_value, CAST(active AS DOUBLE) AS active_customers,
         CAST(net - cogs AS DOUBLE) AS gross_profit,
         CASE WHEN net <> 0 THEN CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) * 100 END AS gross_margin_pct,
         CAST(disc AS DOUBLE) AS discount_value,
         CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) * 100 END AS discount_rate_pct,
         CAST(-cr AS DOUBLE) AS return_value,
         CASE WHEN invoiced <> 0 THEN CAST(-cr AS DOUBLE) / CAST(invoiced AS DOUBLE) * 100 END AS return_rate_pct,
         CAST(i.inv AS DOUBLE) AS inventory_value,
         CASE WHEN i.inv <> 0 THEN CAST((SELECT cogs FROM cogs_window) AS DOUBLE) / CAST(i.inv AS DOUBLE) END AS inventory_turnover,
         CASE WHEN u <> 0 THEN CAST(oh AS DOUBLE) / (CAST(u AS DOUBLE) / 90) END AS stock_coverage_days,
         CAST(slow AS DOUBLE) AS slow_moving_inventory_value, CAST(excess AS DOUBLE) AS excess_inventory_value,
         CAST(sku AS DOUBLE) AS stockout_risk_sku_count
  FROM s, py, o, i)
SELECT page, kpi_id, value FROM (
  SELECT 'sales_performance' AS page, kpi_id, value FROM (UNPIVOT (SELECT net_sales, sales_growth_pct, units_sold, order_count, average_order_value, active_customers FROM v) ON COLUMNS(*) INTO NAME kpi_id VALUE value)
  UNION ALL SELECT 'margin_discount', kpi_id, value FROM (UNPIVOT (SELECT gross_profit, gross_margin_pct, discount_value, discount_rate_pct, return_value, return_rate_pct FROM v) ON COLUMNS(*) INTO NAME kpi_id VALUE value)
  UNION ALL SELECT 'executive_overview', kpi_id, value FROM (UNPIVOT (SELECT net_sales, sales_growth_pct, gross_profit, gross_margin_pct, inventory_value, stockout_risk_sku_count FROM v) ON COLUMNS(*) INTO NAME kpi_id VALUE value)
  UNION ALL SELECT 'inventory_overview', kpi_id, value FROM (UNPIVOT (SELECT inventory_value, inventory_turnover, stock_coverage_days, slow_moving_inventory_value, excess_inventory_value, stockout_risk_sku_count FROM v) ON COLUMNS(*) INTO NAME kpi_id VALUE value)
  UNION ALL SELECT 'inventory_risk', kpi_id, value FROM (UNPIVOT (SELECT slow_moving_inventory_value, excess_inventory_value, stockout_risk_sku_count, inventory_value FROM v) ON COLUMNS(*) INTO NAME kpi_id VALUE value))
