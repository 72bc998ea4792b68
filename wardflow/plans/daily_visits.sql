-- Valid visits that name a patient, per valid facility entry and day.
SELECT v.facility_id, v.entered_at::DATE AS day, f.facility_name, count(v.patient_id) AS visit_count
FROM visits v
JOIN facilities f ON f.facility_id = v.facility_id AND f.is_valid = 1
WHERE v.is_valid = 1 AND v.entered_at IS NOT NULL
GROUP BY ALL
