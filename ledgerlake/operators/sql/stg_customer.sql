SELECT * FROM stg_customer
