SELECT category_name, product_id, product_name, warehouse_id, warehouse_name, positive_inventory_value AS inventory_value,
       stock_coverage_days, excess_inventory_value_60d AS excess_inventory_value,
       CAST(stockout_risk_flag AS BIGINT) AS stockout_risk_sku_count, available_quantity, open_order_quantity,
       days_since_last_positive_sale, slow_moving_flag, stockout_risk_flag
FROM reporting_position
