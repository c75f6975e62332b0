SELECT customer_id, 1000 + ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT customer_id FROM customers)
