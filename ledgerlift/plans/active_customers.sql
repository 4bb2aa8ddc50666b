-- Customer rows marked active.
SELECT customer_id, customer_name FROM source_customers WHERE active
