-- Revenue by month and category with subtotals.
WITH purchases AS (
    SELECT * FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), labelled AS (
    SELECT customer_id, amount, strftime(transaction_date, '%Y-%m') AS month,
           coalesce(customer_category, 'Unknown') AS category
    FROM purchases LEFT JOIN customer_categories USING (customer_id)
)
SELECT ['month_category', 'month', 'category', 'total'][grouping(month, category) + 1] AS grain,
       coalesce(month, 'ALL') AS report_month, coalesce(category, 'ALL') AS customer_category,
       count(*) AS purchase_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS total_amount
FROM labelled GROUP BY CUBE (month, category) HAVING count(*) > 0
