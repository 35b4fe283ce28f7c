WITH s AS (
  SELECT c.customer_id, c.customer_name, sum(net_sales_signed) AS net_sales, sum(net_sales_signed) - sum(cogs_signed) AS gross_profit
  FROM sales_p f JOIN dim_customer c USING (customer_key) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, customer_id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
