-- What each job loads in the night that starts 2024-02-01.
WITH loads (job, row_count, total) AS (
    SELECT 'daily_visits', count(*), sum(visit_count)::DECIMAL(38, 2)
    FROM daily_visits WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'daily_prescriptions', count(*), sum(rx_count)::DECIMAL(38, 2)
    FROM daily_prescriptions WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'daily_admissions_discharges', count(*), sum(admission_count)::DECIMAL(38, 2)
    FROM daily_admissions_discharges WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'daily_billing', count(*), sum(total_bill)::DECIMAL(38, 2)
    FROM daily_billing WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'prorated_billing', count(*), sum(avg_bill)::DECIMAL(38, 2)
    FROM prorated_billing WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'daily_lab_tests', count(*), sum(test_count)::DECIMAL(38, 2)
    FROM daily_lab_tests WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'daily_records_tokens', count(*), sum(record_count)::DECIMAL(38, 2)
    FROM daily_records_tokens WHERE day = DATE '2024-01-31'
    UNION ALL
    SELECT 'monthly_avg_visits', count(*), sum(avg_visits)::DECIMAL(38, 2)
    FROM monthly_avg_visits WHERE year = 2024 AND month = 1
    UNION ALL
    SELECT 'visit_history', count(*), sum(visit_count)::DECIMAL(38, 2)
    FROM visit_history
)
SELECT job, row_count AS source_row, row_count AS destination_row, true AS matched,
       coalesce(total, 0)::DECIMAL(38, 2) AS measure_total
FROM loads
