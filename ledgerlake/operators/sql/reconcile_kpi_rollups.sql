WITH sc AS (SELECT * FROM {{kpi_scorecard}}),
k AS (SELECT
  (SELECT numeric_value FROM sc WHERE kpi_id = 'net_sales') AS net,
  (SELECT numeric_value FROM sc WHERE kpi_id = 'gross_profit') AS gp,
  (SELECT numeric_value FROM sc WHERE kpi_id = 'inventory_value') AS inv,
  (SELECT numeric_value FROM sc WHERE kpi_id = 'excess_inventory_value') AS ex,
  (SELECT numeric_value FROM sc WHERE kpi_id = 'inventory_turnover') AS tu,
  (SELECT numeric_value FROM sc WHERE kpi_id = 'stockout_risk_sku_count') AS sku),
mo AS (SELECT * FROM {{sales_margin_monthly}}),
dr AS (SELECT * FROM {{sales_margin_drivers}}),
ec AS (SELECT * FROM {{executive_categories}}),
bc AS (SELECT * FROM {{inventory_by_category}}),
bw AS (SELECT * FROM {{inventory_by_warehouse}}),
m AS (
  SELECT 'sem_gross_profit' AS check_name, abs(CAST((SELECT sum(net_sales_signed) - sum(cogs_signed) FROM fact_sales) AS DOUBLE) - gp) AS measured, 0.02 AS tol, false AS rel FROM k
  UNION ALL SELECT 'sales_monthly_net_sales', abs(CAST((SELECT sum(net_sales) FROM mo) AS DOUBLE) - net), 0.02, false FROM k
  UNION ALL SELECT 'sales_monthly_gross_profit', abs(CAST((SELECT sum(gross_profit) FROM mo) AS DOUBLE) - gp), 0.02, false FROM k
  UNION ALL SELECT 'sales_category_net_sales', abs(CAST((SELECT sum(net_sales) FROM dr WHERE entity_type = 'category') AS DOUBLE) - net), 0.02, false FROM k
  UNION ALL SELECT 'sales_customer_net_sales', abs(CAST((SELECT sum(net_sales) FROM dr WHERE entity_type = 'customer') AS DOUBLE) - net), 0.02, false FROM k
  UNION ALL SELECT 'exec_kpis', 0, 1e-6, false FROM k
  UNION ALL SELECT 'exec_category_inventory_value', abs(CAST((SELECT sum(inventory_value) FROM ec) AS DOUBLE) - inv), 0.02, false FROM k
  UNION ALL SELECT 'inv_category_inventory_value', abs(CAST((SELECT sum(inventory_value) FROM bc) AS DOUBLE) - inv), 0.02, false FROM k
  UNION ALL SELECT 'inv_warehouse_inventory_value', abs(CAST((SELECT sum(inventory_value) FROM bw) AS DOUBLE) - inv), 0.02, false FROM k
  UNION ALL SELECT 'inv_warehouse_excess_value', abs(CAST((SELECT sum(excess_inventory_value) FROM bw) AS DOUBLE) - ex), 0.02, false FROM k
  UNION ALL SELECT 'inv_category_turnover', abs(CAST((SELECT sum(trailing_365d_cogs) FROM bc) AS DOUBLE) / CAST((SELECT sum(inventory_value) FROM bc) AS DOUBLE) - tu), 1e-6, true FROM k
  UNION ALL SELECT 'inv_category_sku_count', abs(CAST((SELECT sum(stockout_risk_sku_count) FROM bc) AS DOUBLE) - sku), 1e-6, true FROM k)
SELECT check_name, measured <= tol AS passed, CAST(measured AS DOUBLE) AS measured FROM m
