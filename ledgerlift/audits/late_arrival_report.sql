-- The distribution of arrival delays per month.
WITH delays AS (
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month,
           (loaded_at::DATE - transaction_date::DATE)::INTEGER AS delay_days, count(*) AS row_count
    FROM source_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(row_count) OVER (PARTITION BY transaction_month ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY transaction_month) AS arrived_share
FROM delays
