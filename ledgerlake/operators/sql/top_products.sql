WITH s AS (
  SELECT p.product_id, p.product_name, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit, sum(net_sales_signed) AS net_sales
  FROM sales_p f JOIN dim_product p USING (product_key) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY gross_profit DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
