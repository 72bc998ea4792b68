-- Each month's metric rows and orders. The first run finishes two months and the second the others.
WITH months AS (
    SELECT date_trunc('month', entered_at)::DATE AS month_start,
           count(DISTINCT (facility_id, entered_at::DATE, test_code)) AS row_count,
           count(*) AS test_total
    FROM lab_orders
    WHERE is_valid = 1 AND facility_id IS NOT NULL AND test_code IS NOT NULL AND entered_at IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, row_count AS source_row, row_count AS destination_row, test_total,
       if(row_number() OVER (ORDER BY month_start) <= 2, 1, 2) AS finished_in_run
FROM months
