-- Transactions in scope that are not loaded, with the first reason why.
SELECT * FROM (
    SELECT transaction_id, customer_id, transaction_date, amount,
           CASE WHEN transaction_date IS NULL THEN 'missing_date'
                WHEN amount IS NULL THEN 'missing_amount'
                WHEN amount <= 0 THEN 'non_positive_amount'
                WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN NOT EXISTS (FROM source_customers c WHERE c.customer_id = t.customer_id)
                     THEN 'unknown_customer'
                WHEN NOT EXISTS (FROM source_customers c
                                 WHERE c.customer_id = t.customer_id AND c.active)
                     THEN 'inactive_customer'
           END AS reason
    FROM source_transactions t
    WHERE transaction_date IS NULL OR transaction_date >= TIMESTAMP '2025-01-01'
) WHERE reason IS NOT NULL
