WITH o AS (SELECT CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS m FROM sales_p)
SELECT c.customer_id, c.customer_name, sum(net_sales_signed) AS net_sales,
       CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
       sum(net_sales_signed) - sum(cogs_signed) AS gross_profit, any_value(o.m) AS overall_margin_pct
FROM sales_p f JOIN dim_customer c USING (customer_key), o GROUP BY c.customer_id, c.customer_name
