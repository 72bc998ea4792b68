-- The hours of regularly discharged stays, per facility and month of discharge.
WITH lengths AS (
    SELECT *, date_diff('us', admitted_at, discharged_at) / 3.6e9 AS hours
    FROM latest_stays
    WHERE is_valid = 1 AND status_code = 16 AND facility_id IS NOT NULL AND discharged_at >= admitted_at
)
SELECT facility_id, date_trunc('month', discharged_at)::DATE AS month_start, count(*) AS stay_count,
       avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM lengths
GROUP BY ALL
