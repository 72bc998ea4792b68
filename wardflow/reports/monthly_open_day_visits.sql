-- Visits outside Sundays, per day of the month that is no Sunday.
WITH months AS (
    SELECT facility_id, date_trunc('month', entered_at)::DATE AS month_start, count(*) AS visit_count,
           count(*) FILTER (entered_at > last_day(entered_at::DATE)::TIMESTAMP) AS last_day_visits
    FROM visits
    WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND dayofweek(entered_at) <> 0
    GROUP BY ALL
)
SELECT facility_id, month_start, visit_count,
       len([n FOR n IN range(day(last_day(month_start))) IF dayofweek(month_start + n::INT) <> 0])::INT AS open_days,
       ((2 * visit_count + open_days) // (2 * open_days))::INT AS avg_visits,
       last_day_visits
FROM months
