-- On-time purchases per category in sliding 24-hour windows.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, transaction_date)
              - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM purchases WHERE loaded_at BETWEEN transaction_date AND transaction_date + INTERVAL 168 HOUR
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       coalesce(k.customer_category, 'Unknown') AS customer_category,
       count(*) AS purchase_count, sum(amount) AS total_amount
FROM windowed LEFT JOIN customer_categories k USING (customer_id)
GROUP BY 1, 2, 3
