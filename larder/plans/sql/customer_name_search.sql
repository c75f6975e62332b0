SELECT customer_id, full_name
FROM customers
WHERE contains(lower(full_name), 'ama')
