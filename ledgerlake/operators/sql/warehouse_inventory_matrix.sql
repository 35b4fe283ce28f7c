SELECT warehouse_id, sum(positive_inventory_value) AS inventory_value,
       CASE WHEN sum(positive_inventory_value) <> 0 THEN CAST(sum(trailing_365d_cogs) AS DOUBLE) / CAST(sum(positive_inventory_value) AS DOUBLE) END AS inventory_turnover,
       CASE WHEN sum(trailing_90d_invoice_units) <> 0 THEN CAST(sum(on_hand_quantity) AS DOUBLE) / (CAST(sum(trailing_90d_invoice_units) AS DOUBLE) / 90) END AS stock_coverage_days,
       coalesce(sum(positive_inventory_value) FILTER (WHERE slow_moving_flag), 0) AS slow_moving_inventory_value,
       sum(excess_inventory_value_60d) AS excess_inventory_value,
       count(DISTINCT product_key) FILTER (WHERE stockout_risk_flag) AS stockout_risk_sku_count
FROM reporting_position GROUP BY ROLLUP (warehouse_id)
