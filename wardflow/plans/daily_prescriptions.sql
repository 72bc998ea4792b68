-- Finally saved prescriptions that name a patient, per facility and day.
WITH days AS (
    SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS rx_count
    FROM prescriptions
    WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY day) AS source_row_count
FROM days
