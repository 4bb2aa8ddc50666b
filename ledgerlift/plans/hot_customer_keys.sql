-- Ids with at least one percent of all transactions.
WITH counted AS (
    SELECT customer_id, count(*) AS row_count, sum(count(*)) OVER () AS total,
           (SELECT count(*) FROM source_customers c
            WHERE c.customer_id = t.customer_id AND c.active) AS active_rows
    FROM source_transactions t GROUP BY customer_id
)
SELECT customer_id, row_count, row_count / total AS row_share, active_rows,
       row_count * active_rows AS joined_rows
FROM counted WHERE customer_id IS NOT NULL AND 100 * row_count >= total
