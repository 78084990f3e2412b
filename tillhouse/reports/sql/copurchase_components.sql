WITH RECURSIVE labels (product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT target, min(changed.family_id)
    FROM labels changed
    JOIN copurchase_weights ON source = changed.product_id AND weight >= 2
    JOIN recurring.labels known ON known.product_id = target
    WHERE changed.family_id < known.family_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM labels
