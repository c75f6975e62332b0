SELECT customer_id, full_name, segment
FROM customers
WHERE segment IN ('Loyalty', 'Premium')
