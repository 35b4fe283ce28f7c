WITH ex AS (SELECT * FROM {{sales_margin_exceptions}}),
att AS (SELECT * FROM {{executive_attention}}),
m AS (
  SELECT 'sales_screen.exceptions' AS check_name,
         count(*) FILTER (WHERE NOT material_sales_flag OR exception_count < 1 OR exception_count <> CAST(low_margin_flag AS INTEGER) + CAST(high_discount_flag AS INTEGER) + CAST(high_return_flag AS INTEGER)) AS measured FROM ex
  UNION ALL SELECT 'exec_screen.attention', count(*) FILTER (WHERE NOT material_flag OR attention_signal_count < 1) FROM att)
SELECT check_name, measured = 0 AS passed, CAST(measured AS DOUBLE) AS measured FROM m
