-- Purchases above eight times their customer's lower median.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), medians AS (
    SELECT customer_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM purchases GROUP BY customer_id HAVING count(*) >= 10
)
SELECT transaction_id, customer_id, transaction_date, amount, median_amount
FROM purchases JOIN medians USING (customer_id)
WHERE amount > 8 * median_amount
