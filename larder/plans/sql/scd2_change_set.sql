-- The first version of a customer carries its extract row's city and segment.
WITH snap AS (
    SELECT DISTINCT customer_id, full_name, email, city, segment
    FROM customer_snapshots WHERE snapshot_date = DATE '2024-09-01'
)
SELECT s.customer_id, s.full_name, s.email, s.city, s.segment
FROM snap s
JOIN customers c ON c.customer_id = s.customer_id
WHERE s.city IS DISTINCT FROM c.city OR s.segment IS DISTINCT FROM c.segment
