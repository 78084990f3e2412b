SELECT
    product_category_name_english AS category,
    count(*) AS line_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (price IS NULL OR price <= 0) AS bad_price_lines
FROM raw_order_items
LEFT JOIN dim_products USING (product_id)
GROUP BY ALL
