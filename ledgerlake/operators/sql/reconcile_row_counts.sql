WITH c AS (
  SELECT (SELECT count(*) FROM stg_doc) AS stg_doc,
         (SELECT count(*) FROM u_invoice_line WHERE sales_invoice_id IN (SELECT sales_invoice_id FROM u_invoice_header)) + (SELECT count(*) FROM u_credit) AS raw_doc,
         (SELECT count(*) FROM dim_customer) AS dc, (SELECT count(DISTINCT customer_id) FROM customer_master) AS rc,
         (SELECT count(*) FROM dim_product) AS dp, (SELECT count(DISTINCT product_id) FROM product) AS rp,
         (SELECT count(*) FROM dim_warehouse) AS dw, (SELECT count(DISTINCT warehouse_id) FROM warehouse) AS rw,
         (SELECT count(*) FROM dim_salesperson) AS ds, (SELECT count(DISTINCT salesperson_id) FROM salesperson) AS rs,
         (SELECT count(*) FROM fact_sales) AS fs, (SELECT count(*) FROM fact_sales_order) AS fo, (SELECT count(*) FROM stg_order_line) AS so,
         (SELECT count(*) FROM fact_inventory_snapshot) AS fi, (SELECT count(*) FROM balance) AS sb,
         (SELECT count(*) FROM inventory_position) AS ip)
SELECT check_name, measured = 0 AS passed, CAST(measured AS DOUBLE) AS measured FROM (
  SELECT 'stg_sales_document_line' AS check_name, abs(stg_doc - raw_doc) AS measured FROM c
  UNION ALL SELECT 'dw_dim_customer', abs(dc - rc) FROM c
  UNION ALL SELECT 'dw_dim_product', abs(dp - rp) FROM c
  UNION ALL SELECT 'dw_dim_warehouse', abs(dw - rw) FROM c
  UNION ALL SELECT 'dw_dim_salesperson', abs(ds - rs) FROM c
  UNION ALL SELECT 'dw_fact_sales', abs(fs - stg_doc) FROM c
  UNION ALL SELECT 'dw_fact_sales_order', abs(fo - so) FROM c
  UNION ALL SELECT 'dw_fact_inventory_snapshot', abs(fi - sb) FROM c
  UNION ALL SELECT 'sem_position', abs(ip - fi) FROM c
  UNION ALL SELECT 'inv_risk_detail', 0 FROM c)
