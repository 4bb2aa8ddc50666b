-- The findings of the default quality rules on the batch.
WITH batch AS (
    SELECT customer_name, transaction_date, amount
    FROM source_transactions JOIN source_customers USING (customer_id)
    WHERE active AND transaction_date >= '2025-01-01' AND amount > 0
), findings (rule, tolerated_share, broken_rows) AS (
    SELECT 'amount_not_finite', 0.001::DOUBLE, count(*) FROM batch WHERE NOT isfinite(amount)
    UNION ALL
    SELECT 'amount_implausible', 0.001, count(*) FROM batch WHERE amount >= 1e5 AND isfinite(amount)
    UNION ALL
    SELECT 'name_missing', 0.05, count(*) FROM batch WHERE coalesce(customer_name, '') = ''
    UNION ALL
    SELECT 'dated_after_the_run', 0, count(*) FROM batch
    WHERE epoch(transaction_date) > epoch(now())
)
SELECT rule, broken_rows, (SELECT count(*) FROM batch) AS total_rows, tolerated_share,
       EXISTS (FROM batch)
       AND broken_rows <= tolerated_share * (SELECT count(*) FROM batch) AS passed
FROM findings
