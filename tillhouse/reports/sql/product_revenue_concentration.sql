SELECT
    *,
    row_number() OVER ranking AS revenue_rank,
    sum(revenue) OVER ranking::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT product_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM raw_order_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
