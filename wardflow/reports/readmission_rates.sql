-- Regular discharges, each paired with the patient's admissions of the next 720 hours.
WITH kept AS (
    SELECT * FROM latest_stays WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL
), followed AS (
    SELECT d.admission_no, d.facility_id, d.discharged_at, count(a.admission_no) > 0 AS anywhere,
           bool_or(a.facility_id <> d.facility_id) AS elsewhere
    FROM kept d
    LEFT JOIN kept a
        ON a.patient_id = d.patient_id
       AND a.admitted_at > d.discharged_at AND a.admitted_at <= d.discharged_at + INTERVAL 720 HOUR
    WHERE d.status_code = 16 AND d.discharged_at >= d.admitted_at
    GROUP BY ALL
)
SELECT facility_id, date_trunc('month', discharged_at)::DATE AS month_start, count(*) AS discharges,
       count(*) FILTER (anywhere) AS readmitted, count(*) FILTER (elsewhere) AS readmitted_elsewhere,
       readmitted / discharges AS readmission_rate
FROM followed
GROUP BY facility_id, month_start
