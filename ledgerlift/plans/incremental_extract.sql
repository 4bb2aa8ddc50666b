-- Positive transactions from the batch date on.
SELECT customer_id, transaction_date, amount
FROM source_transactions t
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
