-- Every counted row of the six fact tables, summed per facility and day.
WITH counted AS (
    SELECT facility_id, entered_at AS happened_at, 1 AS visit
    FROM visits WHERE is_valid = 1 AND patient_id IS NOT NULL
    UNION ALL BY NAME
    SELECT facility_id, entered_at AS happened_at, 1 AS rx
    FROM prescriptions WHERE is_valid = 1 AND patient_id IS NOT NULL AND is_autosave = 0
    UNION ALL BY NAME
    SELECT facility_id, entered_at AS happened_at, 1 AS test
    FROM lab_orders WHERE is_valid = 1
    UNION ALL BY NAME
    SELECT facility_id, admitted_at AS happened_at, 1 AS admission
    FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL
    UNION ALL BY NAME
    SELECT facility_id, discharged_at AS happened_at, 1 AS discharge
    FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL AND status_code = 16
    UNION ALL BY NAME
    SELECT facility_id, paid_at AS happened_at, amount
    FROM payments WHERE is_valid = 1 AND payment_status = 1 AND amount IS NOT NULL
    UNION ALL BY NAME
    SELECT try_cast(facility_id AS BIGINT) AS facility_id, entered_at AS happened_at, is_record, is_token
    FROM exchange_calls calls
    WHERE (is_record OR is_token) AND regexp_full_match(calls.facility_id, ' *[0-9]{1,18} *')
)
SELECT facility_id, happened_at::DATE AS day, count(visit) AS visit_count, count(rx) AS rx_count,
       count(test) AS test_count, count(admission) AS admission_count, count(discharge) AS discharge_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_bill,
       count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_token) AS token_count
FROM counted
WHERE facility_id IS NOT NULL AND happened_at IS NOT NULL
GROUP BY ALL
