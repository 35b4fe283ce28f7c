SELECT 'dw_resolve.dim_date' AS check_name, count(*) = 0 AS passed, CAST(count(*) AS DOUBLE) AS measured FROM fact_sales WHERE date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'dw_resolve.dim_customer', count(*) = 0, CAST(count(*) AS DOUBLE) FROM fact_sales WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL SELECT 'dw_resolve.dim_product', count(*) = 0, CAST(count(*) AS DOUBLE) FROM fact_sales WHERE product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'dw_resolve.dim_warehouse', count(*) = 0, CAST(count(*) AS DOUBLE) FROM fact_sales WHERE warehouse_key NOT IN (SELECT warehouse_key FROM dim_warehouse)
UNION ALL SELECT 'dw_resolve.dim_salesperson', count(*) = 0, CAST(count(*) AS DOUBLE) FROM fact_sales WHERE salesperson_key NOT IN (SELECT salesperson_key FROM dim_salesperson)
