-- Each retired id with the end of its chain of merges.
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
SELECT p.old_customer_id AS customer_id, e.surviving_id, e.hops, e.hops IS NULL AS in_loop
FROM pointers p LEFT JOIN ends e ON e.customer_id = p.old_customer_id
