-- The batch joined to active customers under surviving ids.
WITH RECURSIVE pointers AS (
    SELECT old_customer_id, new_customer_id FROM customer_merges
    WHERE old_customer_id <> new_customer_id
    QUALIFY row_number() OVER (
        PARTITION BY old_customer_id ORDER BY merged_at DESC, merge_id DESC) = 1
), ends AS (
    -- Walks backwards from the survivors, so ids on or behind a loop are never reached.
    SELECT old_customer_id AS customer_id, new_customer_id AS surviving_id, 1 AS hops
    FROM pointers WHERE new_customer_id NOT IN (SELECT old_customer_id FROM pointers)
    UNION ALL
    SELECT p.old_customer_id, e.surviving_id, e.hops + 1
    FROM ends e JOIN pointers p ON p.new_customer_id = e.customer_id
)
SELECT t.transaction_id, t.customer_id AS source_customer_id, c.customer_id, c.customer_name,
       t.transaction_date, t.amount
FROM source_transactions t
LEFT JOIN ends e ON e.customer_id = t.customer_id
JOIN source_customers c ON c.customer_id = coalesce(e.surviving_id, t.customer_id) AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
