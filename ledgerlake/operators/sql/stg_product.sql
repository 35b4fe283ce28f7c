SELECT * FROM stg_product
