-- The reports that changed a stay's state, each current until the next.
WITH reports AS (
    SELECT *, (patient_id, facility_id, is_valid, admitted_at, discharged_at, status_code)::VARCHAR AS state
    FROM stays
    WHERE admission_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY admission_no, arrived_at
        ORDER BY patient_id DESC NULLS LAST, facility_id DESC NULLS LAST, is_valid DESC NULLS LAST,
                 admitted_at DESC NULLS LAST, discharged_at DESC NULLS LAST, status_code DESC NULLS LAST
    )
), changes AS (
    SELECT *
    FROM reports
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY admission_no ORDER BY arrived_at)
)
SELECT admission_no, (row_number() OVER stay)::INT AS version_no,
       patient_id, facility_id, is_valid, admitted_at, discharged_at, status_code,
       arrived_at AS known_from, lead(arrived_at) OVER stay AS known_to
FROM changes
WINDOW stay AS (PARTITION BY admission_no ORDER BY arrived_at)
