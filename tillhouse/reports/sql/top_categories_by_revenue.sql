SELECT
    product_category_name_english,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    row_number() OVER (ORDER BY revenue DESC, product_category_name_english)::INT AS revenue_rank
FROM fact_order_items
JOIN dim_products USING (product_id)
GROUP BY 1
QUALIFY revenue_rank <= 10
