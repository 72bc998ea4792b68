-- The runs whose file is not what they recorded, with the first fault that explains it.
WITH files AS (
    SELECT dag_id, execution_date, count(*) FILTER (NOT (layout = 'billing' AND line_no = 1)) AS destination_row,
           bool_or(layout = 'billing' AND line_no = 1 AND regexp_matches(line_text, '^"?\d')) AS headerless
    FROM staged_lines
    WHERE layout IN ('billing', 'history')
    GROUP BY ALL
), recorded AS (
    SELECT dag_id, execution_date, source_row FROM count_ledger WHERE source_row IS NOT NULL
)
SELECT dag_id, execution_date,
       CASE WHEN destination_row IS NULL THEN if(source_row = 0, NULL, 'missing')
            WHEN headerless THEN 'headerless'
            WHEN source_row IS NULL THEN 'unrecorded'
            WHEN destination_row < source_row THEN 'short'
            WHEN destination_row > source_row THEN if(destination_row = 2 * source_row, 'doubled', 'long')
       END AS fault,
       source_row, destination_row
FROM recorded
FULL JOIN files USING (dag_id, execution_date)
WHERE fault IS NOT NULL
