WITH sales AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS calendar_day, order_id, total_price
    FROM fact_orders
    JOIN raw_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
), calendar AS (
    SELECT
        customer_state,
        unnest((
            SELECT generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY) FROM sales
        ))::DATE AS calendar_day
    FROM (SELECT DISTINCT customer_state FROM sales)
), daily AS (
    SELECT
        customer_state,
        calendar_day,
        count(order_id) AS order_count,
        coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar
    LEFT JOIN sales USING (customer_state, calendar_day)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (by_day ROWS 6 PRECEDING)::DECIMAL(28, 2) AS revenue_7d,
    sum(revenue) OVER by_day::DECIMAL(28, 2) AS revenue_to_date
FROM daily
WINDOW by_day AS (PARTITION BY customer_state ORDER BY calendar_day)
