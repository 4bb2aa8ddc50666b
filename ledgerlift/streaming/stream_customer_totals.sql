-- Lifetime totals per customer once the whole stream is read.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
)
SELECT customer_id, count(*) AS purchase_count, sum(amount) AS total_amount,
       max(transaction_date) AS last_purchase,
       first(amount ORDER BY transaction_date DESC, amount DESC) AS last_amount
FROM purchases GROUP BY customer_id
