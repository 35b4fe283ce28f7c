SELECT snapshot_date, product_key, product_id, product_no, product_name, category_code, category_name, warehouse_key,
       warehouse_id, warehouse_code, warehouse_name, on_hand_quantity, reserved_quantity, available_quantity,
       positive_inventory_value AS inventory_value, average_daily_units_90d, stock_coverage_days,
       days_since_last_positive_sale, open_order_quantity, slow_moving_flag, excess_quantity_60d,
       excess_inventory_value_60d AS excess_inventory_value, stockout_risk_flag, trailing_365d_cogs,
       position_inventory_turnover, risk_signal_count,
       slow_moving_flag OR excess_inventory_value_60d > 0 AS working_capital_attention_flag,
       stockout_risk_flag AS availability_attention_flag
FROM reporting_position
