SELECT c.customer_id, p.product_id, sum(net_sales_signed) AS net_sales, sum(quantity_signed) AS units_sold,
       sum(net_sales_signed) - sum(cogs_signed) AS gross_profit,
       CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct
FROM sales_p f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key) GROUP BY ALL
