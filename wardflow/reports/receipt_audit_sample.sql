-- The twenty receipts of each facility and month whose numbers have the lowest digests.
WITH members AS (
    SELECT DISTINCT facility_id, date_trunc('month', paid_at)::DATE AS month_start, receipt_no
    FROM payments
    WHERE is_valid = 1 AND payment_status = 1 AND facility_id IS NOT NULL AND paid_at IS NOT NULL
)
SELECT facility_id, month_start,
       (row_number() OVER (PARTITION BY facility_id, month_start ORDER BY sha256(receipt_no::VARCHAR)))::INT
           AS draw_no,
       receipt_no, count(*) OVER (PARTITION BY facility_id, month_start) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM members
QUALIFY draw_no <= 20
