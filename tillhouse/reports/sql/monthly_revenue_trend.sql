SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue
FROM fact_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
QUALIFY row_number() OVER (ORDER BY purchase_month) > 1
    AND row_number() OVER (ORDER BY purchase_month DESC) > 2
