-- Daily prescriptions as the nightly runs saw them, with two facilities restated as known now.
WITH counted AS (
    SELECT *, if(facility_id IN (41003, 41065), 2, 1) AS load_no
    FROM prescriptions
    WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
)
SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS rx_count, load_no
FROM counted
WHERE (load_no = 1 AND arrived_at::DATE <= entered_at::DATE)
   OR (load_no = 2 AND rx_no NOT IN (SELECT rx_no FROM prescriptions WHERE is_valid = 0))
GROUP BY ALL
