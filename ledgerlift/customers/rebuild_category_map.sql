-- Tiers by rank of spend since the batch date.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND amount < 1e9 AND isfinite(amount)
), ranked AS (
    SELECT customer_id, sum(round(amount * 100)::BIGINT)::BIGINT AS spend_cents,
           rank() OVER (ORDER BY spend_cents DESC) AS spend_rank, count(*) OVER () AS n
    FROM purchases WHERE transaction_date >= TIMESTAMP '2025-01-01' GROUP BY customer_id
)
SELECT customer_id, spend_cents, spend_rank,
       CASE WHEN 10 * spend_rank <= n THEN 'Gold' WHEN 10 * spend_rank <= 3 * n THEN 'Silver'
            ELSE 'Bronze' END AS new_category,
       coalesce(customer_category, 'Unknown') AS previous_category
FROM ranked LEFT JOIN customer_categories USING (customer_id)
