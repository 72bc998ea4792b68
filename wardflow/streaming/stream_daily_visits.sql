-- The visits that arrived on their day or the next.
SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS visit_count
FROM visits
WHERE is_valid = 1 AND facility_id IS NOT NULL AND arrived_at::DATE - entered_at::DATE IN (0, 1)
GROUP BY ALL
