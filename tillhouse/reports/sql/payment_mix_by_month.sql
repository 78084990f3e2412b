SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS amount,
    amount / nullif(sum(amount) OVER (PARTITION BY purchase_month), 0) AS amount_share,
    avg(payment_installments) AS mean_installments
FROM clean_payments
JOIN clean_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
