-- Admissions beside regular discharges, for the facility-days that have both.
WITH admissions AS (
    SELECT facility_id, admitted_at::DATE AS day, count(admission_no) AS admission_count
    FROM stays
    WHERE is_valid = 1
    GROUP BY ALL
), discharges AS (
    SELECT facility_id, discharged_at::DATE AS day, count(admission_no) AS discharge_count
    FROM stays
    WHERE is_valid = 1 AND status_code = 16
    GROUP BY ALL
)
SELECT facility_id, day, admission_count, discharge_count,
       count(*) OVER (PARTITION BY day) AS source_row_count
FROM admissions
JOIN discharges USING (facility_id, day)
