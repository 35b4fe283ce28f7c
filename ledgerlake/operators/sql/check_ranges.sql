WITH mo AS (SELECT * FROM {{sales_margin_monthly}}),
ec AS (SELECT * FROM {{executive_categories}}),
bc AS (SELECT * FROM {{inventory_by_category}}),
bw AS (SELECT * FROM {{inventory_by_warehouse}}),
sc AS (SELECT * FROM {{kpi_scorecard}}),
m AS (
  SELECT 'sem_range.position' AS check_name, count(*) FILTER (WHERE positive_inventory_value < 0 OR trailing_90d_invoice_units < 0 OR excess_inventory_value_60d < 0) AS measured FROM inventory_position
  UNION ALL SELECT 'sem_range.sku_count', count(*) FILTER (WHERE kpi_id = 'stockout_risk_sku_count' AND numeric_value < 0) FROM sc
  UNION ALL SELECT 'sales_range.monthly_margin', count(*) FILTER (WHERE abs(gross_margin_pct) > 1000) FROM mo
  UNION ALL SELECT 'exec_range.categories', count(*) FILTER (WHERE inventory_value < 0 OR slow_moving_inventory_value < 0 OR excess_inventory_value < 0 OR stockout_risk_sku_count < 0) FROM ec
  UNION ALL SELECT 'inv_range.categories', count(*) FILTER (WHERE inventory_value < 0 OR slow_moving_inventory_value < 0 OR excess_inventory_value < 0 OR stockout_risk_sku_count < 0 OR product_count < 0 OR slow_moving_position_count < 0 OR excess_position_count < 0 OR stockout_risk_position_count < 0) FROM bc
  UNION ALL SELECT 'inv_range.warehouses', count(*) FILTER (WHERE inventory_value < 0 OR slow_moving_inventory_value < 0 OR excess_inventory_value < 0 OR stockout_risk_sku_count < 0 OR stockout_risk_position_count < 0) FROM bw)
SELECT check_name, measured = 0 AS passed, CAST(measured AS DOUBLE) AS measured FROM m
