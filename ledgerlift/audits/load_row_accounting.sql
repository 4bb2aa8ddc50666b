-- Per arrival day, what becomes of the source rows in a load.
WITH matched AS (
    SELECT *, (SELECT count(*) FROM source_customers c
               WHERE c.customer_id = t.customer_id AND c.active) AS matches
    FROM source_transactions t
), classed AS (
    SELECT loaded_at::DATE AS load_day, matches,
           CASE WHEN transaction_date IS NULL
                     OR transaction_date < TIMESTAMP '2025-01-01' THEN 'date'
                WHEN amount IS NULL OR amount <= 0 THEN 'amount'
                WHEN matches = 0 THEN 'customer' ELSE 'kept' END AS class
    FROM matched
)
SELECT load_day, count(*) AS source_rows,
       count(*) FILTER (class = 'date') AS dropped_by_date,
       count(*) FILTER (class = 'amount') AS dropped_by_amount,
       count(*) FILTER (class = 'customer') AS dropped_by_customer,
       count(*) FILTER (class = 'kept') AS kept_rows,
       coalesce(sum(matches) FILTER (class = 'kept'), 0)::BIGINT AS loaded_rows
FROM classed GROUP BY load_day
