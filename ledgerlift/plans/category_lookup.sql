-- Each transaction with its maintained category.
SELECT transaction_id, customer_id, coalesce(k.customer_category, 'Unknown') AS customer_category
FROM source_transactions LEFT JOIN customer_categories k USING (customer_id)
