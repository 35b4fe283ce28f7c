SELECT p.product_id, p.product_name, sum(net_sales_signed) AS net_sales,
       CASE WHEN sum(net_sales_signed) <> 0 THEN CAST(sum(net_sales_signed) - sum(cogs_signed) AS DOUBLE) / CAST(sum(net_sales_signed) AS DOUBLE) * 100 END AS gross_margin_pct,
       sum(net_sales_signed) - sum(cogs_signed) AS gross_profit
FROM sales_p f JOIN dim_product p USING (product_key) GROUP BY ALL
