-- Loaded rows whose number of copies the corrections change.
WITH last_corrections AS (
    SELECT * FROM transaction_corrections
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT transaction_id, customer_id, transaction_date, amount, FALSE AS corrected
    FROM source_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM last_corrections)
    UNION ALL
    SELECT transaction_id, customer_id, transaction_date, amount, TRUE
    FROM last_corrections WHERE change_type <> 'delete'
), both_sources AS (
    SELECT customer_id, transaction_date, amount, 1 AS run FROM source_transactions
    UNION ALL
    SELECT customer_id, transaction_date, amount, 2 FROM corrected
)
SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
       count(*) FILTER (run = 1) AS rows_before, count(*) FILTER (run = 2) AS rows_after
FROM both_sources t
JOIN source_customers c ON c.customer_id = t.customer_id AND c.active
WHERE t.transaction_date >= TIMESTAMP '2025-01-01' AND t.amount > 0
GROUP BY 1, 2, 3, 4 HAVING rows_before <> rows_after
