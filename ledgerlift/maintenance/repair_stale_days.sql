-- A daily target that lacked all its days, after their repair.
SELECT t.transaction_id, t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category,
       t.transaction_date::DATE AS transaction_day, 1 AS run_number
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
