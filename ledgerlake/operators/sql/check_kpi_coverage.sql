WITH sc AS (SELECT * FROM {{kpi_scorecard}}),
ids AS (SELECT * FROM (VALUES ('net_sales'), ('sales_growth_pct'), ('gross_profit'), ('gross_margin_pct'), ('order_count'),
  ('average_order_value'), ('active_customers'), ('units_sold'), ('discount_value'), ('discount_rate_pct'), ('return_value'),
  ('return_rate_pct'), ('inventory_value'), ('inventory_turnover'), ('stock_coverage_days'), ('slow_moving_inventory_value'),
  ('excess_inventory_value'), ('stockout_risk_sku_count')) t(kpi_id)),
ex_ids AS (SELECT * FROM (VALUES ('net_sales'), ('sales_growth_pct'), ('gross_profit'), ('gross_margin_pct'),
  ('active_customers'), ('discount_rate_pct'), ('return_rate_pct'), ('inventory_value'), ('slow_moving_inventory_value'),
  ('excess_inventory_value'), ('stockout_risk_sku_count')) t(kpi_id)),
ex AS (SELECT * FROM {{executive_kpis}}),
m AS (
  SELECT 'sem_kpi_coverage' AS check_name,
         (SELECT count(*) FROM ids WHERE kpi_id NOT IN (SELECT kpi_id FROM sc WHERE kpi_id IS NOT NULL))
         + (SELECT count(*) FROM (SELECT DISTINCT kpi_id FROM sc WHERE kpi_id IS NOT NULL) WHERE kpi_id NOT IN (SELECT kpi_id FROM ids))
         + (SELECT count(*) - count(DISTINCT kpi_id) FROM sc WHERE kpi_id IS NOT NULL)
         + (SELECT count(*) FROM sc WHERE kpi_id IS NULL OR numeric_value IS NULL OR isnan(numeric_value) OR isinf(numeric_value)) AS measured
  UNION ALL
  SELECT 'exec_kpi_coverage',
         (SELECT count(*) FROM ex_ids WHERE kpi_id NOT IN (SELECT kpi_id FROM ex WHERE kpi_id IS NOT NULL))
         + (SELECT count(*) FROM (SELECT DISTINCT kpi_id FROM ex WHERE kpi_id IS NOT NULL) WHERE kpi_id NOT IN (SELECT kpi_id FROM ex_ids))
         + (SELECT count(*) - count(DISTINCT kpi_id) FROM ex WHERE kpi_id IS NOT NULL)
         + (SELECT count(*) FROM ex WHERE kpi_id IS NULL OR numeric_value IS NULL OR isnan(numeric_value) OR isinf(numeric_value)))
SELECT check_name, measured = 0 AS passed, CAST(measured AS DOUBLE) AS measured FROM m
