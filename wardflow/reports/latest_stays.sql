-- The last reported state of each numbered stay.
SELECT admission_no, patient_id, facility_id, is_valid, admitted_at, discharged_at, status_code
FROM stay_version_history
WHERE known_to IS NULL
