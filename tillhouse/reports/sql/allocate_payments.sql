WITH claims AS (
    SELECT
        order_id,
        seller_id,
        sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(28, 2) AS amount_due,
        (any_value(total_payment_value) * 100)::HUGEINT AS cents
    FROM fact_orders
    LEFT JOIN fact_order_items USING (order_id)
    WHERE total_payment_value IS NOT NULL
    GROUP BY order_id, seller_id
), weighted AS (
    SELECT
        *,
        if(max(amount_due) OVER (PARTITION BY order_id) > 0, greatest(amount_due, 0) * 100, 1)
            ::HUGEINT AS weight
    FROM claims
), divided AS (
    SELECT
        *,
        abs(cents) * weight // sum(weight) OVER (PARTITION BY order_id) AS share,
        abs(cents) * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), ranked AS (
    SELECT
        *,
        abs(cents) - sum(share) OVER (PARTITION BY order_id) AS leftover,
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id NULLS LAST)
            AS no
    FROM divided
)
SELECT
    order_id,
    seller_id,
    amount_due,
    ((sign(cents) * (share + (no <= leftover)::INT))::DECIMAL(26, 0) * 0.01)::DECIMAL(28, 2)
        AS amount_paid
FROM ranked
