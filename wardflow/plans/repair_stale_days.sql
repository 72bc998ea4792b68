-- The facility-days whose count of visits seen by midnight differs from that of visits never cancelled.
WITH counted AS (
    SELECT *, entered_at::DATE AS day
    FROM visits
    WHERE is_valid = 1 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
), nightly AS (
    SELECT facility_id, day, count(patient_id) AS stale_count
    FROM counted
    WHERE arrived_at::DATE <= day
    GROUP BY ALL
), live AS (
    SELECT facility_id, day, count(patient_id) AS visit_count
    FROM counted
    WHERE visit_no NOT IN (SELECT visit_no FROM visits WHERE is_valid = 0)
    GROUP BY ALL
)
SELECT facility_id, day, stale_count, visit_count
FROM nightly
FULL JOIN live USING (facility_id, day)
WHERE stale_count IS DISTINCT FROM visit_count
