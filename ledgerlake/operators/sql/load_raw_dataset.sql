-- Rows and columns written per entity (all rows as stored).
SELECT 'product_category' AS entity, count(*) AS row_count, 4 AS column_count FROM product_category
UNION ALL SELECT 'warehouse' AS entity, count(*) AS row_count, 5 AS column_count FROM warehouse
UNION ALL SELECT 'salesperson' AS entity, count(*) AS row_count, 5 AS column_count FROM salesperson
UNION ALL SELECT 'customer_master' AS entity, count(*) AS row_count, 10 AS column_count FROM customer_master
UNION ALL SELECT 'product' AS entity, count(*) AS row_count, 11 AS column_count FROM product
UNION ALL SELECT 'sales_order_header' AS entity, count(*) AS row_count, 10 AS column_count FROM sales_order_header
UNION ALL SELECT 'sales_order_line' AS entity, count(*) AS row_count, 15 AS column_count FROM sales_order_line
UNION ALL SELECT 'sales_invoice_header' AS entity, count(*) AS row_count, 11 AS column_count FROM sales_invoice_header
UNION ALL SELECT 'sales_invoice_line' AS entity, count(*) AS row_count, 12 AS column_count FROM sales_invoice_line
UNION ALL SELECT 'sales_credit_memo' AS entity, count(*) AS row_count, 16 AS column_count FROM sales_credit_memo
UNION ALL SELECT 'inventory_ledger_entry' AS entity, count(*) AS row_count, 14 AS column_count FROM inventory_ledger_entry
UNION ALL SELECT 'value_entry' AS entity, count(*) AS row_count, 11 AS column_count FROM value_entry
