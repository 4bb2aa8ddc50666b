-- Each distinct delivery once.
SELECT DISTINCT transaction_id, customer_id, transaction_date, amount FROM source_transactions
