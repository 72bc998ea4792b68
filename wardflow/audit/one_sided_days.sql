-- The facility-days that have only one of a paired metric's two kinds of event, with what is lost.
WITH sides (metric, present_side, facility_code, day, unreported_count) AS (
    SELECT 'daily_admissions_discharges', 'admissions', facility_id::VARCHAR, admitted_at::DATE, count(admission_no)
    FROM stays WHERE is_valid = 1 GROUP BY ALL
    UNION ALL
    SELECT 'daily_admissions_discharges', 'discharges', facility_id::VARCHAR, discharged_at::DATE, count(admission_no)
    FROM stays WHERE is_valid = 1 AND status_code = 16 GROUP BY ALL
    UNION ALL
    SELECT 'daily_records_tokens', if(is_record, 'records', 'tokens'), facility_id, entered_at::DATE, count(*)
    FROM exchange_calls WHERE is_record OR is_token GROUP BY ALL
)
SELECT metric, facility_code, day, present_side, unreported_count
FROM sides
WHERE facility_code IS NOT NULL AND day IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY metric, facility_code, day) = 1 AND unreported_count > 0
