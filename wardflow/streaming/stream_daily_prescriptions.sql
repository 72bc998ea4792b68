-- Finally saved prescriptions that arrived before the end of the day after their own.
SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS rx_count
FROM prescriptions
WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND arrived_at < entered_at::DATE + 2
GROUP BY ALL
