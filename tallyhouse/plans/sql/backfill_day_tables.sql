SELECT * FROM landed_days
