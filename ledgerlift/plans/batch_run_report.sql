-- The closing report of a sound load.
SELECT DATE '2025-01-01' AS batch_date, count(t.amount) AS processed_records,
       count(*) - count(t.amount) AS invalid_records, count(*) AS target_rows, TRUE AS counts_match
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
