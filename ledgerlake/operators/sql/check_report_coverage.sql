WITH mo AS (SELECT * FROM {{sales_margin_monthly}}),
dr AS (SELECT * FROM {{sales_margin_drivers}}),
m AS (
  SELECT 'sem_coverage.slow' AS check_name, count(*) FILTER (WHERE slow_moving_flag) AS measured, 1 AS need FROM inventory_position
  UNION ALL SELECT 'sem_coverage.excess', count(*) FILTER (WHERE excess_inventory_value_60d > 0), 1 FROM inventory_position
  UNION ALL SELECT 'sem_coverage.stockout', count(*) FILTER (WHERE stockout_risk_flag), 1 FROM inventory_position
  UNION ALL SELECT 'sales_coverage.months', count(*), 12 FROM mo
  UNION ALL SELECT 'sales_coverage.driver_ranks', count(*) FILTER (WHERE a = 1 AND b = 1), 3
            FROM (SELECT entity_type, min(net_sales_rank) AS a, min(gross_profit_rank) AS b FROM dr GROUP BY entity_type)
  UNION ALL SELECT 'inv_coverage.two_signals', count(*) FILTER (WHERE risk_signal_count >= 2), 1 FROM reporting_position)
SELECT check_name, CASE WHEN check_name = 'sales_coverage.driver_ranks' THEN measured = need ELSE measured >= need END AS passed,
       CAST(measured AS DOUBLE) AS measured FROM m
