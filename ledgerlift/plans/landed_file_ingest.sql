-- Each delivered data line with its outcome and typed fields.
WITH lines AS (
    SELECT line_id, file_name,
           CASE WHEN ends_with(line_text, chr(13)) THEN left(line_text, -1)
                ELSE line_text END AS text
    FROM landed_lines
), fields AS (
    SELECT line_id, file_name, string_split(text, ',') AS f
    FROM lines WHERE text NOT IN ('', 'customer_id,transaction_date,amount')
), judged AS (
    SELECT *, CASE
        WHEN len(f) <> 3 THEN 'bad_shape'
        WHEN f[2] <> '' AND NOT (
            regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND f[2] NOT LIKE '0000%' AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL) THEN 'bad_date'
        WHEN f[3] <> '' AND NOT regexp_full_match(f[3], '-?\d{1,15}(\.\d{1,15})?') THEN 'bad_amount'
        ELSE 'ok' END AS outcome
    FROM fields
)
SELECT line_id, file_name, outcome,
       CASE WHEN outcome = 'ok' THEN nullif(f[1], '') END AS customer_id,
       CASE WHEN outcome = 'ok' THEN TRY_CAST(f[2] AS TIMESTAMP) END AS transaction_date,
       CASE WHEN outcome = 'ok' THEN TRY_CAST(f[3] AS DOUBLE) END AS amount
FROM judged
