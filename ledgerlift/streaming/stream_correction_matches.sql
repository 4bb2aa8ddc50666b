-- Corrections made within seven days of a delivery of their transaction.
SELECT c.correction_id, t.transaction_id, c.change_type, t.customer_id, t.amount AS old_amount,
       c.amount AS new_amount, t.loaded_at, c.corrected_at
FROM (SELECT DISTINCT * FROM transaction_corrections) c
JOIN source_transactions t ON t.transaction_id = c.transaction_id
WHERE c.corrected_at BETWEEN t.loaded_at AND t.loaded_at + INTERVAL 168 HOUR
