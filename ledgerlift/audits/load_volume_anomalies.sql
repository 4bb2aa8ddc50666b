-- Arrivals per day against the median of the 28 days before.
WITH calendar AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE
           AS load_day
    FROM source_transactions
), daily AS (
    SELECT load_day, count(loaded_at) AS row_count,
           count(loaded_at) - count(amount) AS invalid_count
    FROM calendar LEFT JOIN source_transactions ON loaded_at::DATE = load_day GROUP BY load_day
), compared AS (
    SELECT *,
           CASE WHEN count(*) OVER earlier = 28 THEN median(row_count) OVER earlier END AS baseline
    FROM daily WINDOW earlier AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count > 2 * baseline THEN 'high'
               WHEN 2 * row_count < baseline THEN 'low' ELSE 'normal' END AS verdict
FROM compared
