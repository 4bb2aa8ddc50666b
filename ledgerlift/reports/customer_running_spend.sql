-- Each purchase with the spend so far and within 720 hours.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
)
SELECT transaction_id, customer_id, transaction_date, amount,
       sum(amount) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS running_amount,
       count(*) OVER recent AS count_30d, sum(amount) OVER recent AS amount_30d
FROM purchases
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_date)
                  RANGE BETWEEN 720 * 3600000000 - 1 PRECEDING AND CURRENT ROW)
