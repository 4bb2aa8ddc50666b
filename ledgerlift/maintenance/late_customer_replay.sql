-- Transactions of unknown customers, and whether the change feed releases them.
WITH last_changes AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.amount,
       l.customer_id IS NOT NULL AS released, l.customer_name
FROM source_transactions t
LEFT JOIN last_changes l ON l.customer_id = t.customer_id AND l.change_type <> 'delete' AND l.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0 AND t.customer_id IS NOT NULL
  AND NOT EXISTS (FROM source_customers c WHERE c.customer_id = t.customer_id)
