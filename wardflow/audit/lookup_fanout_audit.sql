-- The codes of valid facts that do not have exactly one valid entry in their list.
WITH used (code_list, code, fact_rows) AS (
    SELECT 'facilities', facility_id, count(*) FROM visits WHERE is_valid = 1 GROUP BY facility_id
    UNION ALL
    SELECT 'payment_modes', mode_id, count(*) FROM payments WHERE is_valid = 1 GROUP BY mode_id
    UNION ALL
    SELECT 'lab_tests', test_code, count(*) FROM lab_orders WHERE is_valid = 1 GROUP BY test_code
), listed (code_list, code, is_valid) AS (
    SELECT 'facilities', facility_id, is_valid FROM facilities
    UNION ALL
    SELECT 'payment_modes', mode_id, is_valid FROM payment_modes
    UNION ALL
    SELECT 'lab_tests', test_code, is_valid FROM lab_tests
), matches AS (
    SELECT used.*, count(listed.code) AS entries, count(*) FILTER (is_valid = 1) AS valid_entries
    FROM used
    LEFT JOIN listed USING (code_list, code)
    GROUP BY ALL
)
SELECT code_list, code,
       CASE WHEN code IS NULL THEN 'null_code'
            WHEN entries = 0 THEN 'missing'
            WHEN valid_entries = 0 THEN 'retired'
            ELSE 'multiplied' END AS problem,
       fact_rows, valid_entries, fact_rows * valid_entries AS joined_rows
FROM matches
WHERE valid_entries <> 1
