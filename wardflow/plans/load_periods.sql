-- Daily visits as known on 2024-03-15, with February to April restated without cancelled visits.
WITH counted AS (
    SELECT *, if(entered_at >= '2024-02-01' AND entered_at < '2024-05-01', 2, 1) AS load_no
    FROM visits
    WHERE is_valid = 1 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
)
SELECT facility_id, entered_at::DATE AS day, count(patient_id) AS visit_count, load_no
FROM counted
WHERE (load_no = 1 AND arrived_at < '2024-03-15')
   OR (load_no = 2 AND visit_no NOT IN (SELECT visit_no FROM visits WHERE is_valid = 0))
GROUP BY ALL
