-- The ten greatest spenders of each month and category.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND amount < 1e9 AND isfinite(amount)
), spend AS (
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month,
           coalesce(k.customer_category, 'Unknown') AS customer_category, customer_id,
           sum(round(amount * 100)::BIGINT)::BIGINT AS spend_cents
    FROM purchases LEFT JOIN customer_categories k USING (customer_id) GROUP BY 1, 2, 3
)
SELECT transaction_month, customer_category,
       row_number() OVER (PARTITION BY transaction_month, customer_category
                          ORDER BY spend_cents DESC, customer_id)::INTEGER AS spend_rank,
       customer_id, spend_cents
FROM spend QUALIFY spend_rank <= 10
