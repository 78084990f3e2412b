SELECT
    CASE
        WHEN product_id IS NULL THEN 'no_id'
        WHEN raw_products.product_id IS NULL THEN 'not_in_catalogue'
        WHEN product_id NOT IN (SELECT product_id FROM clean_products) THEN 'dropped'
        WHEN product_category_name IS NULL THEN 'unlisted'
        WHEN product_category_name_english IS NULL THEN 'untranslated'
        ELSE 'complete'
    END AS product_state,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM raw_order_items
LEFT JOIN raw_products USING (product_id)
LEFT JOIN raw_category_translation USING (product_category_name)
GROUP BY 1
