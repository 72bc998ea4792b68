-- Each facility's visits on all 182 days from 2023-11-01, with moving and running figures.
WITH counts AS (
    SELECT * FROM visit_history WHERE visit_count > 0 AND day BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
), calendar AS (
    SELECT facility_id, DATE '2023-11-01' + unnest(range(182))::INT AS day
    FROM (SELECT DISTINCT facility_id FROM counts)
), series AS (
    SELECT facility_id, day, coalesce(visit_count, 0) AS visit_count
    FROM calendar
    LEFT JOIN counts USING (facility_id, day)
)
SELECT *, if(day >= DATE '2023-11-07', avg(visit_count) OVER (days ROWS 6 PRECEDING), NULL) AS avg_7_days,
       visit_count - lag(visit_count, 7) OVER days AS week_change,
       (sum(visit_count) OVER (PARTITION BY facility_id, last_day(day) ORDER BY day))::BIGINT AS month_to_date
FROM series
WINDOW days AS (PARTITION BY facility_id ORDER BY day)
