SELECT * FROM fact_inventory_snapshot
