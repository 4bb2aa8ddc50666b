-- The population stability index of each month's amounts against the month before.
WITH purchases AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
           len([edge FOR edge IN [5, 10, 20, 50, 100, 200, 500, 1000] IF edge <= amount]) AS band
    FROM source_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), shares AS (
    SELECT month, bands.band, count(*) AS purchase_count,
           (count(*) FILTER (purchases.band = bands.band) + 0.5::DOUBLE) / (count(*) + 4.5) AS share
    FROM purchases, range(9) AS bands (band)
    GROUP BY ALL
)
SELECT now.month AS transaction_month, now.purchase_count,
       sum((now.share - earlier.share) * ln(now.share / earlier.share)) AS stability_index,
       CASE WHEN stability_index IS NULL THEN 'no_baseline'
            WHEN stability_index >= 0.25 THEN 'major_shift'
            WHEN stability_index >= 0.1 THEN 'moderate_shift'
            ELSE 'stable' END AS verdict
FROM shares now
LEFT JOIN shares earlier ON earlier.month + INTERVAL 1 MONTH = now.month AND earlier.band = now.band
GROUP BY now.month, now.purchase_count
