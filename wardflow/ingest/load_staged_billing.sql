-- Each billing line after the header with its three typed values, or the reason for rejecting it.
WITH split AS (
    SELECT *,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields
    FROM staged_lines
    WHERE layout = 'billing' AND line_no <> 1
), judged AS (
    SELECT *,
           CASE WHEN line_text IS NULL OR array_to_string(raw, ',') <> line_text OR len(raw) < 3 THEN 'shape'
                WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d( 00:00:00)?')
                  OR fields[1] LIKE '0000%' OR try_cast(fields[1] AS DATE) IS NULL THEN 'day'
                WHEN NOT regexp_full_match(fields[2], '(-?\d{1,16}(\.\d\d?)?)?') THEN 'total_bill'
           END AS reject_reason,
           if(reject_reason IS NULL, fields, NULL) AS kept
    FROM split
)
SELECT line_id, dag_id, execution_date, kept[1]::DATE AS day,
       nullif(kept[2], '')::DECIMAL(18, 2) AS total_bill, kept[3] AS payment_mode, reject_reason
FROM judged
