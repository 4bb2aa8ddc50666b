-- The plain join that the salted one must equal.
SELECT t.transaction_id, t.customer_id, c.customer_name, t.transaction_date, t.amount
FROM source_transactions t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
