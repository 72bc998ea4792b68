-- Faulty rows per fact table and facility.
WITH facts (source_table, facility_id, patient_id, is_valid, happened_at, arrived_at, content) AS (
    SELECT 'visits', facility_id, patient_id, is_valid, entered_at, arrived_at, t::VARCHAR FROM visits t
    UNION ALL
    SELECT 'prescriptions', facility_id, patient_id, is_valid, entered_at, arrived_at, t::VARCHAR
    FROM prescriptions t
    UNION ALL
    SELECT 'stays', facility_id, patient_id, is_valid, coalesce(discharged_at, admitted_at), arrived_at, t::VARCHAR
    FROM stays t
    UNION ALL
    SELECT 'payments', facility_id, patient_id, is_valid, paid_at, arrived_at, t::VARCHAR FROM payments t
    UNION ALL
    SELECT 'lab_orders', facility_id, patient_id, is_valid, entered_at, arrived_at, t::VARCHAR FROM lab_orders t
)
SELECT source_table, facility_id, count(*) AS row_count,
       count(*) FILTER (is_valid IS DISTINCT FROM 1) AS invalid_rows,
       count(*) FILTER (patient_id IS NULL) AS null_patient_rows,
       count(*) FILTER (happened_at IS NULL) AS null_time_rows,
       count(*) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (arrived_at::DATE > happened_at::DATE) AS late_rows,
       coalesce(facility_id IN (SELECT facility_id FROM facilities WHERE is_valid = 1), false) AS known_facility
FROM facts
GROUP BY source_table, facility_id
