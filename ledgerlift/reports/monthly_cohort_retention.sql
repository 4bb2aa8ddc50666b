-- Buyers per first-purchase month and months since.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), months AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM purchases
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS buyers, cohort_size, buyers / cohort_size AS retention
FROM months JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
