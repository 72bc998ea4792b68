-- Each history file with its bad lines and, if it has none, what it loads.
SELECT dag_id, execution_date, count(*) AS line_count,
       count(*) FILTER (NOT good) AS bad_lines,
       min(line_no) FILTER (NOT good) AS first_bad_line,
       if(bool_and(good), count(*), 0) AS loaded_rows,
       if(bool_and(good), sum(visit_count), 0)::BIGINT AS loaded_visits
FROM history_lines
GROUP BY dag_id, execution_date
