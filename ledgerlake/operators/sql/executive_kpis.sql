SELECT * FROM {{kpi_scorecard}}
WHERE kpi_id IN ('net_sales', 'sales_growth_pct', 'gross_profit', 'gross_margin_pct', 'active_customers',
  'discount_rate_pct', 'return_rate_pct', 'inventory_value', 'slow_moving_inventory_value', 'excess_inventory_value',
  'stockout_risk_sku_count')
