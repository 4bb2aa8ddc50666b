-- Each transaction with the customer change in force at its date.
WITH instants AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.amount,
       CASE WHEN c.change_id IS NULL THEN 'unknown' WHEN c.change_type = 'delete' THEN 'deleted'
            WHEN c.active THEN 'active' ELSE 'inactive' END AS customer_state,
       CASE WHEN c.change_type <> 'delete' THEN c.customer_name END AS customer_name
FROM source_transactions t
ASOF LEFT JOIN instants c ON c.customer_id = t.customer_id AND t.transaction_date >= c.changed_at
