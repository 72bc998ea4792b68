-- Each day from a facility's first visit on, against the median and spread of its weekday.
WITH series AS (
    SELECT facility_id, day, visit_count
    FROM visit_trends
    QUALIFY sum(visit_count) OVER (PARTITION BY facility_id ORDER BY day) > 0
), usual AS (
    SELECT *, median(visit_count) OVER (PARTITION BY facility_id, dayofweek(day)) AS usual_count FROM series
), spreads AS (
    SELECT *, median(abs(visit_count - usual_count)) OVER (PARTITION BY facility_id, dayofweek(day)) AS spread
    FROM usual
)
SELECT *, CASE WHEN visit_count > usual_count + 4 * greatest(spread, 1) THEN 'surge'
               WHEN visit_count < usual_count - 4 * greatest(spread, 1) THEN 'drop'
               ELSE 'normal' END AS verdict
FROM spreads
