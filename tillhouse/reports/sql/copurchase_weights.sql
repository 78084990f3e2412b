WITH members AS (SELECT DISTINCT order_id, product_id FROM raw_order_items)
SELECT a.product_id AS source, b.product_id AS target, count(*) AS weight
FROM members a
JOIN members b USING (order_id)
WHERE a.product_id != b.product_id
GROUP BY ALL
