SELECT category_code, max(category_name) AS category_name, sum(positive_inventory_value) AS inventory_value,
       CASE WHEN sum(positive_inventory_value) <> 0 THEN CAST(sum(trailing_365d_cogs) AS DOUBLE) / CAST(sum(positive_inventory_value) AS DOUBLE) END AS inventory_turnover,
       CASE WHEN sum(trailing_90d_invoice_units) <> 0 THEN CAST(sum(on_hand_quantity) AS DOUBLE) / (CAST(sum(trailing_90d_invoice_units) AS DOUBLE) / 90) END AS stock_coverage_days,
       sum(excess_inventory_value_60d) AS excess_inventory_value
FROM reporting_position GROUP BY category_code
