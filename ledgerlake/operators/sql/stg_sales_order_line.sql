SELECT * FROM stg_order_line
