-- Valid orders per facility, day and valid entry of the test list.
WITH days AS (
    SELECT o.facility_id, o.entered_at::DATE AS day, o.test_code, t.test_name, count(*) AS test_count
    FROM lab_orders o
    JOIN lab_tests t ON t.test_code = o.test_code AND t.is_valid = 1
    WHERE o.is_valid = 1 AND o.facility_id IS NOT NULL AND o.entered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY day) AS source_row_count
FROM days
