SELECT p.category_code, max(p.category_name) AS category_name, sum(discount_signed) AS discount_value,
       -coalesce(sum(net_sales_signed) FILTER (WHERE source_document_type = 'credit_memo'), 0) AS return_value
FROM sales_p f JOIN dim_product p USING (product_key) GROUP BY ALL
