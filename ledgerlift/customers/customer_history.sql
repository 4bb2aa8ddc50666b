-- Customer versions with their validity periods.
WITH instants AS (
    SELECT *, change_type = 'delete' AS deleted FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM instants
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY deleted OR lag(deleted, 1, TRUE) OVER timeline
         OR customer_name IS DISTINCT FROM lag(customer_name) OVER timeline
         OR active IS DISTINCT FROM lag(active) OVER timeline
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM effective
)
SELECT customer_id, changed_at AS valid_from, valid_to, customer_name, active,
       valid_to IS NULL AS is_current
FROM periods WHERE NOT deleted
