-- Visits outside Sundays and up to the start of the month's last day, per calendar day of the month.
WITH months AS (
    SELECT facility_id, last_day(entered_at::DATE) AS last_day, count(patient_id) AS visit_count
    FROM visits
    WHERE is_valid = 1 AND facility_id IS NOT NULL
      AND dayofweek(entered_at) <> 0 AND entered_at <= last_day(entered_at::DATE)::TIMESTAMP
    GROUP BY ALL
)
SELECT facility_id, year(last_day)::INT AS year, month(last_day)::INT AS month, visit_count,
       ((2 * visit_count + day(last_day)) // (2 * day(last_day)))::INT AS avg_visits,
       count(*) OVER (PARTITION BY last_day) AS source_row_count,
       (last_day + 1)::VARCHAR || 'T00:00:00+05:30' AS run_stamp
FROM months
