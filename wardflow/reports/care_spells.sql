-- A stay opens a spell if it is admitted over 12 hours after all of the patient's earlier stays ended.
WITH kept AS (
    SELECT *, admitted_at - INTERVAL 12 HOUR > max(coalesce(discharged_at, 'infinity')) OVER (
        PARTITION BY patient_id ORDER BY admitted_at, admission_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM latest_stays
    WHERE is_valid = 1 AND patient_id IS NOT NULL AND admitted_at <= coalesce(discharged_at, 'infinity')
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY admitted_at, admission_no) AS spell
    FROM kept
)
SELECT min(admission_no) AS spell_id, patient_id, min(admitted_at) AS started_at,
       if(count(discharged_at) = count(*), max(discharged_at), NULL) AS ended_at,
       count(*) AS stay_count, count(DISTINCT facility_id) AS facility_count
FROM numbered
GROUP BY patient_id, spell
