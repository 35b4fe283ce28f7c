SELECT * EXCLUDE (posting_date) FROM fact_sales
