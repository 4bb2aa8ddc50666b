-- Hourly counts once the whole stream is read.
SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS received_records,
       count(*) FILTER (known AND amount IS NOT NULL) AS processed_records,
       count(*) FILTER (known AND amount IS NULL) AS invalid_records,
       count(*) FILTER (NOT known) AS unmatched_records
FROM (
    SELECT *, EXISTS (FROM source_customers c
                      WHERE c.customer_id = t.customer_id AND c.active) AS known
    FROM source_transactions t
)
GROUP BY 1
