-- Completed order lines that say who bought and when.
SELECT * FROM completed WHERE user_id IS NOT NULL AND order_date IS NOT NULL
