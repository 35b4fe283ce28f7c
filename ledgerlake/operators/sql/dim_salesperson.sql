SELECT * FROM dim_salesperson
