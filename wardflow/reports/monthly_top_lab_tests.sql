-- The ten most requested valid tests per facility and month.
WITH counts AS (
    SELECT facility_id, date_trunc('month', entered_at)::DATE AS month_start, test_code, count(*) AS test_count
    FROM lab_orders
    WHERE is_valid = 1 AND facility_id IS NOT NULL AND entered_at IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT test_code, min(test_name) AS test_name FROM lab_tests WHERE is_valid = 1 GROUP BY ALL
)
SELECT facility_id, month_start,
       (row_number() OVER (PARTITION BY facility_id, month_start ORDER BY test_count DESC, test_code))::INT AS rank,
       test_code, test_name, test_count,
       test_count / sum(test_count) OVER (PARTITION BY facility_id, month_start) AS share
FROM counts
JOIN names USING (test_code)
QUALIFY rank <= 10
