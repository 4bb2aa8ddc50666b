-- The transactions with their last corrections applied.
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
)
SELECT * FROM corrected
