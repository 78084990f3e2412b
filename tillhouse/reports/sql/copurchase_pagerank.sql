WITH RECURSIVE products AS (
    SELECT source, count(*) AS neighbour_count, sum(weight) AS total, count(*) OVER () AS n
    FROM copurchase_weights
    GROUP BY source
), scores (source, score, iteration) AS (
    SELECT source, 1 / n, 0 FROM products
    UNION ALL
    SELECT target, 0.15 / n + 0.85 * sum(score * weight / total), iteration + 1
    FROM scores
    JOIN products USING (source)
    JOIN copurchase_weights USING (source)
    WHERE iteration < 20
    GROUP BY target, n, iteration
)
SELECT source AS product_id, neighbour_count, score
FROM scores
JOIN products USING (source)
WHERE iteration = 20
