SELECT * FROM reporting_position
