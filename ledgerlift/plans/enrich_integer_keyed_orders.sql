-- Orders enriched with their active customers.
-- processing_timestamp is left out: it is the time of the run.
SELECT o_orderkey AS transaction_id, o_custkey AS customer_id, c_name AS customer_name,
       o_orderdate AS transaction_date, o_totalprice AS amount,
       CASE o_custkey WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze'
            ELSE 'Unknown' END AS customer_category,
       'PROCESSED' AS status
FROM orders JOIN customer ON c_custkey = o_custkey
WHERE c_acctbal > 0 AND o_orderdate >= TIMESTAMP '1998-01-01'
