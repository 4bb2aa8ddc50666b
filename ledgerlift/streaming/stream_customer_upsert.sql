-- The customers that exist once the whole change stream is read.
WITH last_changes AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, customer_name, active, changed_at AS updated_at
FROM last_changes WHERE change_type <> 'delete'
