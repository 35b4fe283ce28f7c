SELECT 'raw_balance_grid' AS check_name,
       (SELECT count(*) FROM balance) = (SELECT count(DISTINCT product_id) FROM product) * (SELECT count(DISTINCT warehouse_id) FROM warehouse) AS passed,
       CAST(abs((SELECT count(*) FROM balance) - (SELECT count(DISTINCT product_id) FROM product) * (SELECT count(DISTINCT warehouse_id) FROM warehouse)) AS DOUBLE) AS measured
