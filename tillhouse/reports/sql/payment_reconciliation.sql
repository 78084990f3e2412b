SELECT
    order_id,
    (total_price + total_freight)::DECIMAL(28, 2) AS amount_due,
    total_payment_value AS amount_paid,
    (coalesce(amount_paid, 0) - coalesce(amount_due, 0))::DECIMAL(28, 2) AS difference,
    CASE
        WHEN amount_due IS NULL AND amount_paid IS NOT NULL THEN 'no_items'
        WHEN amount_paid IS NULL AND amount_due IS NOT NULL THEN 'no_payment'
        WHEN difference > 0 THEN 'overpaid'
        WHEN difference < 0 THEN 'underpaid'
    END AS finding
FROM fact_orders
WHERE finding IS NOT NULL
