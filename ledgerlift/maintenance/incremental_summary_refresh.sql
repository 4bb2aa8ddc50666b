-- Daily revenue per category, made afresh from the corrected rows.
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
SELECT transaction_date::DATE AS transaction_day,
       coalesce(k.customer_category, 'Unknown') AS customer_category,
       count(*) AS row_count, sum(amount) AS total_amount
FROM corrected LEFT JOIN customer_categories k USING (customer_id)
WHERE transaction_date IS NOT NULL AND amount > 0 AND isfinite(amount)
GROUP BY 1, 2
