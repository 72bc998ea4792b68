-- The lines of the history files with their two values, and whether both are sound.
WITH split AS (
    SELECT *,
           regexp_full_match(
               line_text,
               '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"),(-?\d+|"-?\d+")'
           ) AS well_shaped,
           string_split(replace(line_text, '"', ''), ',') AS fields
    FROM staged_lines
    WHERE layout = 'history'
)
SELECT line_id, dag_id, execution_date, line_no,
       try_strptime(fields[1], '%Y-%m-%d %H:%M:%S')::DATE AS day,
       try_cast(fields[2] AS INT) AS visit_count,
       coalesce(well_shaped AND year(day) > 0 AND visit_count IS NOT NULL, false) AS good
FROM split
