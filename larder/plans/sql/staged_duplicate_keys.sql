SELECT order_line_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM staged_sales
GROUP BY order_line_id
HAVING COUNT(*) > 1
