-- Each run request with the number of rows it would have loaded.
WITH requests AS (
    SELECT request_id, requested_at,
           CASE WHEN batch_date IS NULL THEN DATE '2025-01-01'
                WHEN regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND batch_date NOT LIKE '0000%' THEN TRY_CAST(batch_date AS DATE)
           END AS effective_date
    FROM batch_requests
), pairs AS (
    SELECT t.transaction_date, t.loaded_at
    FROM source_transactions t
    JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
    WHERE t.amount > 0
)
SELECT r.request_id, r.effective_date IS NOT NULL AS accepted, r.effective_date,
       CASE WHEN r.effective_date IS NOT NULL THEN count(p.loaded_at) END AS expected_rows
FROM requests r
LEFT JOIN pairs p ON p.loaded_at <= r.requested_at AND p.transaction_date >= r.effective_date
GROUP BY r.request_id, r.effective_date
