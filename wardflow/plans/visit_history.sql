-- Valid visits that name a patient, per facility and day, without any lookup.
SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS visit_count
FROM visits
WHERE is_valid = 1 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
GROUP BY ALL
