WITH s AS (
  SELECT p.category_code, max(p.category_name) AS category_name, sum(net_sales_signed) AS net_sales
  FROM sales_p f JOIN dim_product p USING (product_key) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, category_code) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
