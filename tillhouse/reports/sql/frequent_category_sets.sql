WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM raw_order_items
    JOIN dim_products USING (product_id)
    WHERE product_category_name_english != 'unknown'
), subsets (order_id, categories, last_category, set_size) AS (
    SELECT order_id, category, category, 1 FROM baskets
    UNION ALL
    SELECT order_id, categories || ', ' || category, category, set_size + 1
    FROM subsets
    JOIN baskets USING (order_id)
    WHERE category > last_category
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= 3
)
SELECT
    categories,
    set_size,
    count(*) AS basket_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM subsets
WHERE set_size > 1
GROUP BY categories, set_size
HAVING basket_count * 2000 >= (SELECT count(DISTINCT order_id) FROM baskets)
