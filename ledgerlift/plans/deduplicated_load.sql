-- The last delivery of each transaction with the newest record of its customer.
WITH last_deliveries AS (
    SELECT * FROM source_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 customer_id DESC NULLS LAST) = 1
), newest_customers AS (
    SELECT * FROM source_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, active DESC NULLS LAST,
                 customer_name DESC NULLS LAST) = 1
)
SELECT t.transaction_id, t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category
FROM last_deliveries t
JOIN newest_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
