-- What customers with several active rows add to a load.
WITH repeated AS (
    SELECT customer_id, count(*) AS active_rows, count(DISTINCT customer_name) AS distinct_names
    FROM source_customers WHERE active AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) >= 2
)
SELECT r.customer_id, active_rows, distinct_names, count(t.transaction_id) AS transaction_rows,
       count(t.transaction_id) * (active_rows - 1) AS extra_rows,
       coalesce(sum(t.amount) FILTER (isfinite(t.amount)), 0) * (active_rows - 1) AS extra_amount
FROM repeated r
LEFT JOIN source_transactions t ON t.customer_id = r.customer_id
 AND t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
GROUP BY r.customer_id, active_rows, distinct_names
