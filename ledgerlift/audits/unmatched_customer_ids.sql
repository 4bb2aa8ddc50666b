-- Transaction ids without an active customer, and the active id closest in spelling.
WITH spelled AS (
    SELECT customer_id,
           translate(trim(customer_id, ' ' || chr(9)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT customer_id FROM source_transactions
          UNION SELECT customer_id FROM source_customers)
)
SELECT t.customer_id,
       CASE WHEN EXISTS (FROM source_customers c WHERE c.customer_id = t.customer_id)
            THEN 'inactive' ELSE 'unknown' END AS reason,
       count(*) AS row_count,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       (SELECT min(c.customer_id) FROM source_customers c JOIN spelled o USING (customer_id)
        WHERE c.active AND o.spelling = s.spelling) AS suggested_id
FROM source_transactions t JOIN spelled s ON s.customer_id = t.customer_id
WHERE NOT EXISTS (FROM source_customers c WHERE c.customer_id = t.customer_id AND c.active)
GROUP BY t.customer_id, s.spelling
