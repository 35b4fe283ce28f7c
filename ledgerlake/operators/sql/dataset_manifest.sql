-- Rows as stored, column count and ordered column list per entity.
SELECT 'product_category' AS entity, count(*) AS row_count, 4 AS column_count, 'product_category_id,category_code,category_name,parent_category_id' AS columns FROM product_category
UNION ALL SELECT 'warehouse' AS entity, count(*) AS row_count, 5 AS column_count, 'warehouse_id,warehouse_code,warehouse_name,region,active_flag' AS columns FROM warehouse
UNION ALL SELECT 'salesperson' AS entity, count(*) AS row_count, 5 AS column_count, 'salesperson_id,salesperson_code,display_name,sales_region,active_flag' AS columns FROM salesperson
UNION ALL SELECT 'customer_master' AS entity, count(*) AS row_count, 10 AS column_count, 'customer_id,customer_no,customer_name,customer_group,country_code,postal_region,salesperson_id,payment_terms_code,blocked_flag,created_date' AS columns FROM customer_master
UNION ALL SELECT 'product' AS entity, count(*) AS row_count, 11 AS column_count, 'product_id,product_no,product_name,product_category_id,base_unit_of_measure,standard_sales_price,standard_unit_cost,preferred_supplier_id,replenishment_lead_time_days,discontinued_flag,created_date' AS columns FROM product
UNION ALL SELECT 'sales_order_header' AS entity, count(*) AS row_count, 10 AS column_count, 'sales_order_id,order_no,customer_id,order_date,requested_delivery_date,salesperson_id,currency_code,status,document_discount_amount,created_at' AS columns FROM sales_order_header
UNION ALL SELECT 'sales_order_line' AS entity, count(*) AS row_count, 15 AS column_count, 'sales_order_line_id,sales_order_id,line_no,product_id,warehouse_id,ordered_quantity,shipped_quantity,invoiced_quantity,outstanding_quantity,unit_price,line_discount_pct,line_discount_amount,net_line_amount,promised_delivery_date,line_status' AS columns FROM sales_order_line
UNION ALL SELECT 'sales_invoice_header' AS entity, count(*) AS row_count, 11 AS column_count, 'sales_invoice_id,invoice_no,customer_id,invoice_date,posting_date,salesperson_id,currency_code,source_order_no,document_discount_amount,total_net_amount,total_tax_amount' AS columns FROM sales_invoice_header
UNION ALL SELECT 'sales_invoice_line' AS entity, count(*) AS row_count, 12 AS column_count, 'sales_invoice_line_id,sales_invoice_id,line_no,source_order_no,source_order_line_no,product_id,warehouse_id,quantity,unit_price,gross_line_amount,discount_amount,net_line_amount' AS columns FROM sales_invoice_line
UNION ALL SELECT 'sales_credit_memo' AS entity, count(*) AS row_count, 16 AS column_count, 'sales_credit_memo_id,credit_memo_no,customer_id,posting_date,reason_code,line_no,original_invoice_no,original_invoice_line_no,product_id,warehouse_id,return_quantity,unit_price,discount_amount,net_credit_amount,disposition,total_net_amount' AS columns FROM sales_credit_memo
UNION ALL SELECT 'inventory_ledger_entry' AS entity, count(*) AS row_count, 14 AS column_count, 'inventory_ledger_entry_id,entry_no,product_id,warehouse_id,posting_date,entry_type,quantity,remaining_quantity,document_type,document_no,document_line_no,source_entity_type,source_entity_id,transfer_pair_id' AS columns FROM inventory_ledger_entry
UNION ALL SELECT 'value_entry' AS entity, count(*) AS row_count, 11 AS column_count, 'value_entry_id,value_entry_no,inventory_ledger_entry_id,posting_date,entry_type,cost_amount_actual,sales_amount_actual,discount_amount,document_type,document_no,document_line_no' AS columns FROM value_entry
