-- Row count of each built star table.
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_warehouse' AS table_name, count(*) AS row_count FROM dim_warehouse
UNION ALL SELECT 'dim_salesperson' AS table_name, count(*) AS row_count FROM dim_salesperson
UNION ALL SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'fact_sales_order' AS table_name, count(*) AS row_count FROM fact_sales_order
UNION ALL SELECT 'fact_inventory_movement' AS table_name, count(*) AS row_count FROM fact_inventory_movement
UNION ALL SELECT 'fact_inventory_snapshot' AS table_name, count(*) AS row_count FROM fact_inventory_snapshot
