WITH s AS (
  SELECT sp.salesperson_id, sp.display_name, sum(f.net_sales_signed) AS net_sales
  FROM fact_sales f JOIN dim_salesperson sp USING (salesperson_key) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, salesperson_id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
