-- Open and closed stays per facility, by the last reported state of each.
SELECT facility_id, count(*) FILTER (discharged_at IS NULL) AS open_stays, count(discharged_at) AS closed_stays,
       min(admitted_at) FILTER (discharged_at IS NULL) AS oldest_open
FROM latest_stays
WHERE is_valid = 1 AND facility_id IS NOT NULL AND admitted_at IS NOT NULL
GROUP BY ALL
