-- The daily visits, with the facility's name in February and March 2024 only.
SELECT facility_id, day, facility_name, visit_count FROM daily_visits WHERE day >= '2024-02-01' AND day < '2024-04-01'
UNION ALL
SELECT facility_id, day, NULL, visit_count FROM visit_history WHERE day < '2024-02-01' OR day >= '2024-04-01'
