SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT
        AS product_rank,
    product_id,
    line_count,
    revenue,
    sum(revenue) OVER (PARTITION BY category)::DECIMAL(28, 2) AS category_revenue
FROM (
    SELECT
        product_category_name_english AS category,
        product_id,
        count(*) AS line_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM fact_order_items
    JOIN dim_products USING (product_id)
    GROUP BY ALL
)
QUALIFY product_rank <= 3
