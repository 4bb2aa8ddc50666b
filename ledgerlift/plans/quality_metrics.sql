-- Counts of enriched rows with and without an amount.
SELECT count(*) AS total_records, count(t.amount) AS processed_records,
       count(*) - count(t.amount) AS invalid_records
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01'
