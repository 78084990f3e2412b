SELECT
    * REPLACE (
        if(payment_type = 'not_defined', 'unknown', payment_type) AS payment_type,
        if(payment_installments = 0, 1, payment_installments) AS payment_installments
    ),
    payment_installments IS NOT DISTINCT FROM 0 AS installments_corrected
FROM raw_payments
