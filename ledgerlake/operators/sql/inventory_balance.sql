SELECT * FROM balance
