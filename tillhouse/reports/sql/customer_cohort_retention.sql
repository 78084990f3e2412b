WITH visits AS (
    SELECT
        customer_unique_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM clean_orders
    JOIN raw_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_people,
    cohort_size,
    active_people / cohort_size AS retention
FROM visits
JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY 1
) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
