-- Occupied beds after every admission, discharge and midnight, read off for the 182 days from 2023-11-01.
WITH kept AS (
    SELECT *
    FROM latest_stays
    WHERE is_valid = 1 AND facility_id IS NOT NULL AND admitted_at < coalesce(discharged_at, 'infinity')
), moves (facility_id, moved_at, beds) AS (
    SELECT facility_id, admitted_at, 1 FROM kept
    UNION ALL
    SELECT facility_id, discharged_at, -1 FROM kept WHERE discharged_at IS NOT NULL
    UNION ALL
    SELECT facility_id, (DATE '2023-11-01' + unnest(range(182))::INT)::TIMESTAMP, 0
    FROM (SELECT DISTINCT facility_id FROM kept)
), levels AS (
    SELECT *, moved_at::DATE AS day, sum(beds) OVER (PARTITION BY facility_id ORDER BY moved_at) AS occupied
    FROM moves
)
SELECT facility_id, day, arg_min(occupied, moved_at)::BIGINT AS midnight_beds, max(occupied)::BIGINT AS peak_beds
FROM levels
WHERE day BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
GROUP BY ALL
