SELECT * FROM inventory_position
