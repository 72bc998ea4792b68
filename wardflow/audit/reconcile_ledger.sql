-- Each run's recorded count beside the lines of its file.
WITH counts AS (
    SELECT dag_id, execution_date, source_row AS recorded_rows FROM count_ledger WHERE source_row IS NOT NULL
), files AS (
    SELECT dag_id, execution_date, count(*) FILTER (NOT (layout = 'billing' AND line_no = 1)) AS lines
    FROM staged_lines
    WHERE layout IN ('billing', 'history')
    GROUP BY ALL
)
SELECT dag_id, execution_date, recorded_rows IS NOT NULL AS recorded, coalesce(recorded_rows, 0) AS source_row,
       coalesce(lines, 0) AS destination_row, source_row = destination_row AS matched
FROM counts
FULL JOIN files USING (dag_id, execution_date)
