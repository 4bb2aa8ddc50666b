-- Charges within a minute of an equal one under another id.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), charges AS (
    SELECT DISTINCT transaction_id, customer_id, transaction_date, amount FROM purchases
)
SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
       lag(transaction_date) OVER alike AS previous_date
FROM charges
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY transaction_date, transaction_id)
QUALIFY previous_transaction_id <> transaction_id
    AND epoch_us(transaction_date) - epoch_us(previous_date) <= 60000000
