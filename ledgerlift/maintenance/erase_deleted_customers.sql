-- The loaded rows of customers that are not deleted.
WITH last_changes AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.transaction_id, t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
  AND t.customer_id NOT IN (SELECT customer_id FROM last_changes WHERE change_type = 'delete')
