-- Transactions delivered more than once. A value is wrapped in a list so that null counts.
SELECT transaction_id, count(*) AS deliveries,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT [customer_id]) > 1 AS customer_varies,
       count(DISTINCT [transaction_date]) > 1 AS date_varies,
       count(DISTINCT [amount]) > 1 AS amount_varies
FROM source_transactions
GROUP BY transaction_id
HAVING count(*) > 1
