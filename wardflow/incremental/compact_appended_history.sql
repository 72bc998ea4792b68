-- Per job and day, the last and the first of its good history lines.
SELECT dag_id, day, last(visit_count ORDER BY execution_date, line_id) AS visit_count,
       max(execution_date) AS last_run, first(visit_count ORDER BY execution_date, line_id) AS first_count,
       count(*) AS copies, count(DISTINCT visit_count) AS distinct_counts
FROM history_lines
WHERE good
GROUP BY dag_id, day
