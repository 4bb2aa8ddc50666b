-- Nulls, distinct values and the commonest value of six columns.
SELECT 'source_transactions' AS table_name, 'customer_id' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT customer_id AS v, count(*) AS n FROM source_transactions GROUP BY 1)
UNION ALL
SELECT 'source_transactions' AS table_name, 'transaction_date' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT transaction_date AS v, count(*) AS n FROM source_transactions GROUP BY 1)
UNION ALL
SELECT 'source_transactions' AS table_name, 'amount' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT amount AS v, count(*) AS n FROM source_transactions GROUP BY 1)
UNION ALL
SELECT 'source_customers' AS table_name, 'customer_id' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT customer_id AS v, count(*) AS n FROM source_customers GROUP BY 1)
UNION ALL
SELECT 'source_customers' AS table_name, 'customer_name' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT customer_name AS v, count(*) AS n FROM source_customers GROUP BY 1)
UNION ALL
SELECT 'source_customers' AS table_name, 'active' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_count
FROM (SELECT active AS v, count(*) AS n FROM source_customers GROUP BY 1)
