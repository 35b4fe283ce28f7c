SELECT * FROM fact_sales_order
