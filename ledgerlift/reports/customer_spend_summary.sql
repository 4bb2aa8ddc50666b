-- Lifetime purchases of each active customer.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
)
SELECT customer_id, coalesce(k.customer_category, 'Unknown') AS customer_category,
       count(amount) AS purchase_count, coalesce(sum(amount), 0) AS total_amount,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(*) FILTER (transaction_date >= TIMESTAMP '2025-01-01') = 0 AS dormant
FROM (SELECT DISTINCT customer_id FROM source_customers WHERE active AND customer_id IS NOT NULL)
LEFT JOIN purchases USING (customer_id)
LEFT JOIN customer_categories k USING (customer_id)
GROUP BY 1, 2
