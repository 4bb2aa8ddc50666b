-- The newest customer rows with every later change applied.
WITH newest_customers AS (
    SELECT * FROM source_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, active DESC NULLS LAST,
                 customer_name DESC NULLS LAST) = 1
), last_changes AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT l.*, b.customer_id IS NULL AS is_new
    FROM last_changes l LEFT JOIN newest_customers b ON b.customer_id = l.customer_id
    WHERE b.updated_at IS NULL OR l.changed_at > b.updated_at
)
SELECT customer_id, customer_name, active, updated_at, 'kept' AS outcome
FROM newest_customers WHERE customer_id NOT IN (SELECT customer_id FROM applied)
UNION ALL
SELECT customer_id, customer_name, active, changed_at,
       CASE WHEN is_new THEN 'inserted' ELSE 'updated' END
FROM applied WHERE change_type <> 'delete'
