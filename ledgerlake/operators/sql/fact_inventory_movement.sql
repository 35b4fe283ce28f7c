SELECT * FROM fact_inventory_movement
