-- Per day, the whole source against a target that was never loaded.
SELECT t.transaction_date::DATE AS transaction_day, count(*) AS expected_rows,
       0::BIGINT AS target_rows, sum(IF(isfinite(t.amount), t.amount, 0)) AS expected_amount,
       0::DOUBLE AS target_amount, 'missing' AS verdict
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
GROUP BY transaction_day
