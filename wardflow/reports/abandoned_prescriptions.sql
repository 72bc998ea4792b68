-- Runs of saves at most 30 minutes apart that hold no final save.
WITH saves AS (
    SELECT *, entered_at > lag(entered_at) OVER patient + INTERVAL 30 MINUTE AS after_gap
    FROM prescriptions
    WHERE is_valid = 1 AND is_autosave IN (0, 1)
      AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND entered_at IS NOT NULL
    WINDOW patient AS (PARTITION BY facility_id, patient_id ORDER BY entered_at)
), sittings AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY facility_id, patient_id ORDER BY entered_at) AS sitting
    FROM saves
)
SELECT facility_id, patient_id, min(entered_at) AS started_at, max(entered_at) AS ended_at,
       count(DISTINCT rx_no) AS autosaves
FROM sittings
GROUP BY facility_id, patient_id, sitting
HAVING min(is_autosave) = 1
