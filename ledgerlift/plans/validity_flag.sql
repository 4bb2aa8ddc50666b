-- Each transaction with whether it has an amount.
SELECT transaction_id, customer_id, transaction_date, amount,
       CASE WHEN amount IS NULL THEN 0 ELSE 1 END AS is_valid
FROM source_transactions
